WITH replaced AS (
    SELECT DISTINCT target_table, row_id, true AS written FROM matching_updates
    QUALIFY NOT bool_or(bad) OVER (PARTITION BY statement_id)
)
SELECT table_name, count(row_id) AS row_count, count(written) AS rows_written
FROM (SELECT unnest(['persons', 'plain_companies', 'board_companies', 'share_prices',
                     'company_industries', 'portfolios']) AS table_name)
LEFT JOIN (stored_rows LEFT JOIN replaced USING (target_table, row_id)) ON target_table = table_name
GROUP BY ALL
