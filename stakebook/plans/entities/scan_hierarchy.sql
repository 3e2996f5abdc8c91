SELECT 'owner' AS scan_level, 'person' AS entity_kind, person_id AS entity_id,
       person_name AS entity_name, CAST(NULL AS BIGINT) AS num_shares,
       CAST(NULL AS INTEGER) AS seat_count, true AS own_row
FROM persons
UNION ALL
SELECT 'owner', 'company', company_id, company_name, NULL, NULL, false FROM plain_companies
UNION ALL
SELECT 'owner', 'board_company', company_id, company_name, NULL, NULL, false FROM board_companies
UNION ALL
SELECT 'company', 'company', company_id, company_name, num_shares, NULL, true FROM plain_companies
UNION ALL
SELECT 'company', 'board_company', company_id, company_name, num_shares, NULL, false
FROM board_companies
UNION ALL
SELECT 'board', 'board_company', company_id, company_name, num_shares,
       CAST(len(person_ids) AS INTEGER), true
FROM board_companies
