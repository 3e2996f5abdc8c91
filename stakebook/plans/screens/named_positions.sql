SELECT person_name AS person, company_name, shares,
       shares * CAST(share_price AS DOUBLE) AS market_value
FROM long_lots
JOIN persons ON person_id = owner_id
JOIN companies USING (company_id)
JOIN share_prices USING (company_id)
