WITH stored AS (
    SELECT target_table, row_id FROM stored_rows
    WHERE target_table IN ('plain_companies', 'board_companies')
),
batch AS (
    SELECT target_table, row_id,
           bool_or(row_id IN (SELECT company_id FROM share_prices)
                   OR row_id IN (SELECT company_id FROM company_industries))
               OVER (PARTITION BY statement_id) AS rejected
    FROM requests SEMI JOIN stored USING (target_table, row_id)
    WHERE op = 'delete'
)
SELECT target_table AS table_name, row_id AS company_id,
       CASE bool_and(rejected) WHEN false THEN 'deleted' WHEN true THEN 'refused'
            ELSE 'untouched' END AS outcome
FROM stored LEFT JOIN batch USING (target_table, row_id)
GROUP BY ALL
