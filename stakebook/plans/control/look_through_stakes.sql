WITH RECURSIVE links AS (
    SELECT owner_id, company_id, shares / num_shares AS weight
    FROM holdings JOIN companies USING (company_id) WHERE num_shares > 0
),
walks AS (
    SELECT person_id, person_id AS company_id, [person_id] AS visited, CAST(1 AS DOUBLE) AS worth
    FROM persons
    UNION ALL
    SELECT person_id, l.company_id, list_append(visited, l.company_id), worth * weight
    FROM walks w JOIN links l ON l.owner_id = w.company_id
    WHERE NOT list_contains(visited, l.company_id)
)
SELECT person_id, company_id, count(*) AS chains,
       coalesce(sum(worth) FILTER (len(visited) = 2), 0) AS direct_fraction,
       sum(worth) AS total_fraction
FROM walks
WHERE len(visited) > 1
GROUP BY ALL
