SELECT company_id, cap / sum(cap) OVER () AS weight
FROM (
    SELECT company_id, num_shares * CAST(share_price AS DOUBLE) AS cap
    FROM companies JOIN share_prices USING (company_id)
    WHERE num_shares > 0 AND share_price > 0 AND isfinite(share_price)
)
