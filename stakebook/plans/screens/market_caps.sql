SELECT company_id, num_shares * CAST(share_price AS DOUBLE) AS market_cap
FROM companies JOIN share_prices USING (company_id)
WHERE num_shares > 0 AND share_price > 0 AND isfinite(share_price)
