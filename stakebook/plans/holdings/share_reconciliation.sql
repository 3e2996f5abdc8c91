WITH totals AS (
    SELECT company_id, num_shares,
           CAST(coalesce(sum(shares) FILTER (shares > 0), 0) AS BIGINT) AS long_shares,
           CAST(coalesce(-sum(shares) FILTER (shares < 0), 0) AS BIGINT) AS short_shares
    FROM companies LEFT JOIN lots USING (company_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN num_shares > 0 THEN short_shares / num_shares END AS short_fraction,
       CASE WHEN coalesce(num_shares, 0) <= 0 THEN 'unknown'
            WHEN long_shares < num_shares THEN 'under'
            WHEN long_shares > num_shares THEN 'over'
            ELSE 'exact' END AS finding
FROM totals
