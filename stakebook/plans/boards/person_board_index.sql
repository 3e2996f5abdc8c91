SELECT person_id, count(*) AS board_count,
       string_agg(company_id, ',' ORDER BY company_id) AS company_ids
FROM directors
GROUP BY ALL
