WITH held AS (
    SELECT company_id, shares,
           CASE WHEN owner_id = company_id THEN 'treasury'
                WHEN EXISTS (SELECT 1 FROM directors d
                             WHERE d.company_id = h.company_id AND d.person_id = h.owner_id)
                     THEN 'insider'
                WHEN 20 * CAST(shares AS HUGEINT) >= num_shares THEN 'block' END AS holder
    FROM holdings h JOIN companies USING (company_id)
),
totals AS (
    SELECT company_id, num_shares,
           CAST(coalesce(sum(shares) FILTER (holder = 'treasury'), 0) AS BIGINT) AS treasury_shares,
           CAST(coalesce(sum(shares) FILTER (holder = 'insider'), 0) AS BIGINT) AS insider_shares,
           CAST(coalesce(sum(shares) FILTER (holder = 'block'), 0) AS BIGINT) AS block_shares
    FROM companies LEFT JOIN held USING (company_id) WHERE num_shares > 0 GROUP BY ALL
)
SELECT t.*,
       greatest(num_shares - treasury_shares - insider_shares - block_shares, 0) AS float_shares,
       float_shares * CAST(share_price AS DOUBLE) AS float_value
FROM totals t
LEFT JOIN (SELECT * FROM share_prices WHERE isfinite(share_price) AND share_price > 0)
    USING (company_id)
