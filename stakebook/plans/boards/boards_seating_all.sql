WITH lookups AS (
    SELECT request_id, row_id AS row_key, list_distinct(person_ids) AS wanted
    FROM checked_rows WHERE target_table = 'board_companies'
)
SELECT request_id, row_key, company_id, CAST(len(wanted) AS INTEGER) AS group_size,
       CAST(len(list_distinct(person_ids)) - len(wanted) AS INTEGER) AS other_directors
FROM lookups JOIN board_companies ON list_has_all(person_ids, wanted)
WHERE len(wanted) > 0 AND row_key IS DISTINCT FROM company_id
