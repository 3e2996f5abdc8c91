SELECT company_id, owner_id, count(*) AS lot_count,
       CAST(coalesce(sum(shares) FILTER (shares > 0), 0) AS BIGINT) AS long_shares,
       CAST(coalesce(-sum(shares) FILTER (shares < 0), 0) AS BIGINT) AS short_shares
FROM lots
GROUP BY ALL
