SELECT row_id AS owner_id, element_no, company_id AS company_text, shares_text
FROM elements
WHERE request_id IS NULL
