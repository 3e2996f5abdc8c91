WITH valued AS (
    SELECT company_id, ultimate_id AS head_id, hops, coalesce(num_shares, 0) AS num_shares,
           CASE WHEN num_shares > 0 AND isfinite(share_price) THEN CAST(share_price AS DOUBLE)
                ELSE 0 END AS price
    FROM companies LEFT JOIN ultimates USING (company_id) LEFT JOIN share_prices USING (company_id)
),
held AS (
    SELECT h.*, c.price, c.head_id, o.head_id AS owner_head
    FROM holdings h JOIN valued c USING (company_id) LEFT JOIN valued o ON o.company_id = h.owner_id
),
members AS (
    SELECT *,
           (SELECT coalesce(sum(shares), 0) FROM held h
            WHERE h.company_id = m.company_id AND owner_head = m.head_id) AS internal,
           (SELECT coalesce(sum(shares), 0) FROM held h
            WHERE h.company_id = m.company_id AND owner_head IS DISTINCT FROM m.head_id
              AND owner_id <> m.head_id) AS minority,
           (SELECT coalesce(fsum(shares * h.price), 0) FROM held h
            WHERE owner_id = m.company_id AND h.head_id IS DISTINCT FROM m.head_id) AS outside
    FROM valued m WHERE head_id IS NOT NULL
)
SELECT head_id, count(*) AS members, fsum(num_shares * price) AS gross_value,
       fsum(internal * price) AS internal_value, fsum((num_shares - internal) * price) AS net_value,
       fsum(minority * price) AS minority_value, fsum(outside) AS outside_value
FROM members GROUP BY head_id HAVING max(hops) > 0
