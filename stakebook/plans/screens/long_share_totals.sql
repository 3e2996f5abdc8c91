SELECT company_id, CAST(sum(shares) AS BIGINT) AS long_shares FROM long_lots GROUP BY ALL
