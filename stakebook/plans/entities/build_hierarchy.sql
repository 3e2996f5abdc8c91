WITH seated AS (
    SELECT company_id, person_id FROM directors
    UNION
    SELECT company_id, person_id FROM board_appointments SEMI JOIN persons USING (person_id)
)
SELECT company_id AS entity_id,
       CASE WHEN count(person_id) > 0 THEN 'board_company' ELSE 'company' END AS entity_kind,
       company_name AS entity_name, num_shares,
       string_agg(person_id, ',' ORDER BY person_id) AS board
FROM companies LEFT JOIN seated USING (company_id)
GROUP BY company_id, company_name, num_shares
UNION ALL
SELECT person_id, 'person', person_name, NULL, NULL FROM persons
