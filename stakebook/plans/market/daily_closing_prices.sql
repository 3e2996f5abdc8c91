SELECT company_id, trading_day, close_price, updates,
       CAST(close_price AS DOUBLE)
           / nullif(lag(close_price) OVER (PARTITION BY company_id ORDER BY trading_day), 0) - 1
           AS daily_return
FROM closes SEMI JOIN companies USING (company_id)
