WITH valued AS (
    SELECT industry, company_id,
           CASE WHEN isfinite(share_price)
                THEN num_shares * CAST(share_price AS DOUBLE) END AS worth
    FROM industries JOIN companies USING (company_id) LEFT JOIN share_prices USING (company_id)
)
SELECT industry, count(*) AS companies, count(worth) AS valued_companies,
       sum(worth) AS market_value,
       first(company_id ORDER BY worth DESC, company_id) FILTER (worth IS NOT NULL) AS leader_id
FROM valued
GROUP BY ALL
