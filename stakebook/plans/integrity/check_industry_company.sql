SELECT request_id, row_id AS row_key,
       CASE WHEN row_id IS NULL THEN 'null'
            WHEN row_id IN (SELECT person_id FROM persons) THEN 'person'
            ELSE 'unknown' END AS reason
FROM checked_rows ANTI JOIN companies ON company_id = row_id
WHERE target_table = 'company_industries'
