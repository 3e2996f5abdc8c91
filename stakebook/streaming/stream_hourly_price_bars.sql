SELECT company_id, date_trunc('hour', quoted_at) AS hour_start,
       first(share_price ORDER BY quoted_at, update_id) AS open_price,
       max(share_price) AS high_price, min(share_price) AS low_price,
       last(share_price ORDER BY quoted_at, update_id) AS close_price, count(*) AS updates
FROM valid_quotes
GROUP BY ALL
