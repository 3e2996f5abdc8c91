WITH valued AS (
    SELECT person_id, company_id, shares * CAST(share_price AS DOUBLE) AS worth,
           sum(worth) OVER (PARTITION BY person_id) AS total
    FROM long_lots JOIN share_prices USING (company_id) JOIN persons ON person_id = owner_id
)
SELECT person_id, industry, sum(worth) AS market_value,
       sum(worth) / nullif(any_value(total), 0) AS weight
FROM valued JOIN industries USING (company_id)
GROUP BY ALL
