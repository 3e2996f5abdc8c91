WITH afterwards AS (
    SELECT * FROM stored_rows
    UNION ALL BY NAME
    SELECT * FROM judged_inserts QUALIFY NOT bool_or(bad) OVER (PARTITION BY statement_id)
)
SELECT table_name, count(row_id) AS row_count, count(statement_id) AS rows_written
FROM (SELECT unnest(['persons', 'plain_companies', 'board_companies', 'share_prices',
                     'company_industries', 'portfolios']) AS table_name)
LEFT JOIN afterwards ON target_table = table_name
GROUP BY ALL
