WITH ranked AS (
    SELECT *, sum(shares) OVER (PARTITION BY company_id) AS total,
           sum(shares) OVER largest_first AS so_far, row_number() OVER largest_first AS place
    FROM holdings SEMI JOIN companies USING (company_id)
    WINDOW largest_first AS (PARTITION BY company_id ORDER BY shares DESC, owner_id)
)
SELECT company_id, count(*) AS holders, CAST(sum(shares) AS BIGINT) AS held_shares,
       sum(pow(shares / total, 2)) AS concentration,
       min(place) FILTER (2 * so_far > total) AS majority_holders
FROM ranked
GROUP BY ALL
