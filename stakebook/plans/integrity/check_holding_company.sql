SELECT request_id, row_id AS row_key, element_no, company_id,
       CASE WHEN company_id IN (SELECT person_id FROM persons) THEN 'person'
            ELSE 'unknown' END AS reason
FROM elements ANTI JOIN companies USING (company_id)
WHERE problem IS NULL
