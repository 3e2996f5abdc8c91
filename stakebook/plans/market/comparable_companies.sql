WITH caps AS (
    SELECT company_id, num_shares * CAST(share_price AS DOUBLE) AS market_cap
    FROM companies JOIN share_prices USING (company_id)
    WHERE num_shares > 0 AND share_price > 0 AND isfinite(share_price)
)
SELECT a.company_id, b.company_id AS comparable_id, a.market_cap, b.market_cap AS comparable_cap
FROM caps a JOIN caps b
  ON b.market_cap BETWEEN a.market_cap * (1 - 1e-3) AND a.market_cap * (1 + 1e-3)
WHERE a.company_id <> b.company_id
