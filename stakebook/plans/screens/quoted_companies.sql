SELECT company_id, company_name
FROM companies
WHERE company_id IN (SELECT company_id FROM valid_quotes)
