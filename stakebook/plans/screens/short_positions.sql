SELECT owner_id, element_no, company_name, shares
FROM lots JOIN companies USING (company_id)
WHERE shares < 0
