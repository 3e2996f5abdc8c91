SELECT update_id, company_id, quoted_at, share_price,
       median(CAST(share_price AS DOUBLE))
           OVER (PARTITION BY company_id, date_trunc('month', quoted_at)) AS usual_price
FROM valid_quotes
QUALIFY share_price > usual_price * 10 OR CAST(share_price AS DOUBLE) * 10 < usual_price
