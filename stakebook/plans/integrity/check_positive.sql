SELECT target_table AS table_name, request_id, row_id AS row_key, 'num_shares' AS column_name,
       CASE WHEN num_shares = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM checked_rows
WHERE target_table IN ('plain_companies', 'board_companies') AND num_shares <= 0
UNION ALL
SELECT target_table, request_id, row_id, 'share_price',
       CASE WHEN NOT isfinite(share_price) THEN 'not_finite'
            WHEN share_price = 0 THEN 'zero' ELSE 'negative' END
FROM checked_rows
WHERE target_table = 'share_prices' AND (share_price <= 0 OR NOT isfinite(share_price))
