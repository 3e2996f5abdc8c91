SELECT person_name AS person, sum(shares * CAST(share_price AS DOUBLE)) AS net_worth
FROM long_lots JOIN share_prices USING (company_id) JOIN persons ON person_id = owner_id
GROUP BY person
ORDER BY person
