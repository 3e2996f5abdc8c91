SELECT * FROM long_lots QUALIFY shares = max(shares) OVER (PARTITION BY company_id)
