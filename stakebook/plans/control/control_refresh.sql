WITH RECURSIVE all_lots AS (
    SELECT owner_id, company_id, held, issued FROM issued_lots
    UNION ALL
    SELECT owner_id, company_id, shares, num_shares
    FROM valid_filings JOIN companies USING (company_id) WHERE shares > 0 AND num_shares > 0
),
refreshed AS (
    SELECT owner_id, company_id, (2 * held * 100000000 + issued) // (2 * issued) AS units
    FROM all_lots
    UNION
    SELECT s.owner_id, l.company_id, (2 * held * units + issued) // (2 * issued)
    FROM refreshed s JOIN all_lots l ON l.owner_id = s.company_id
)
SELECT owner_id AS person_id, company_id, coalesce(earlier, 0) / 1e6 AS percentage_before,
       later / 1e6 AS percentage_after,
       CASE WHEN earlier > 10000000 THEN 'raised' ELSE 'gained' END AS outcome
FROM (SELECT owner_id, company_id, sum(units) AS later FROM refreshed GROUP BY ALL)
LEFT JOIN (SELECT owner_id, company_id, sum(units) AS earlier FROM stakes GROUP BY ALL)
    USING (owner_id, company_id)
WHERE owner_id IN (SELECT person_id FROM persons)
  AND later > 10000000 AND later IS DISTINCT FROM earlier
