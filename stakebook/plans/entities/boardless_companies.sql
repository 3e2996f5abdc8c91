SELECT 'company' AS entity_kind, company_id AS entity_id, company_name AS entity_name, num_shares
FROM plain_companies
