SELECT person_id, trading_day, count(*) AS priced_lots,
       sum(shares * CAST(close_price AS DOUBLE)) AS net_worth
FROM long_lots JOIN closes USING (company_id) JOIN persons ON person_id = owner_id
GROUP BY ALL
