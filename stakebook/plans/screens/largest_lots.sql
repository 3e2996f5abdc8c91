SELECT company_id, max(shares) AS max_shares FROM long_lots GROUP BY ALL
