WITH worth AS (
    SELECT owner_id AS person_id,
           sum(shares * CAST(round(100 * CAST(share_price AS DOUBLE)) AS HUGEINT)) AS cents
    FROM long_lots JOIN share_prices USING (company_id)
    WHERE isfinite(share_price)
    GROUP BY ALL
)
SELECT person_id, person_name, CAST(coalesce(cents, 0) AS BIGINT) AS worth_cents,
       rank() OVER richest_first AS wealth_rank,
       sum(worth_cents) OVER richest_first / nullif(sum(worth_cents) OVER (), 0) AS cumulative_share
FROM persons LEFT JOIN worth USING (person_id)
WINDOW richest_first AS (ORDER BY worth_cents DESC)
