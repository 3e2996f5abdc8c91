WITH prices AS (
    SELECT company_id, CAST(coalesce(q.share_price, s.share_price) AS DOUBLE) AS price
    FROM share_prices s FULL JOIN latest_quotes q USING (company_id)
)
SELECT person_id, count(*) AS priced_lots, sum(shares * price) AS net_worth
FROM long_lots JOIN prices USING (company_id) JOIN persons ON person_id = owner_id
GROUP BY ALL
