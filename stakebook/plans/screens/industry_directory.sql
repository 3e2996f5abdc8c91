SELECT industry, company_name AS company
FROM industries JOIN companies USING (company_id)
ORDER BY industry, company
