WITH added AS (
    SELECT owner_id, count(*) AS filed, sum(shares) FILTER (shares > 0) AS filed_shares,
           last(company_id ORDER BY filed_at, filing_id) AS last_company_id
    FROM valid_filings GROUP BY ALL
)
SELECT owner_id,
       CAST(coalesce(len(company_wise_shares), 0) + coalesce(filed, 0) AS INTEGER) AS element_count,
       CAST(coalesce(filed, 0) AS INTEGER) AS lots_added,
       CAST(coalesce(held_shares, 0) + coalesce(filed_shares, 0) AS BIGINT) AS long_shares,
       last_company_id
FROM portfolios
FULL JOIN added USING (owner_id)
LEFT JOIN (SELECT owner_id, sum(shares) AS held_shares FROM long_lots GROUP BY ALL) USING (owner_id)
