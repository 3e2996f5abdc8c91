SELECT *, CASE WHEN person_id IS NULL THEN 'null'
               WHEN person_id IN (SELECT company_id FROM companies) THEN 'company'
               ELSE 'unknown' END AS reason
FROM (
    SELECT request_id, row_id AS row_key,
           CAST(generate_subscripts(person_ids, 1) AS INTEGER) AS element_no,
           unnest(person_ids) AS person_id
    FROM checked_rows WHERE target_table = 'board_companies'
)
ANTI JOIN persons USING (person_id)
