WITH RECURSIVE walks AS (
    SELECT company_id AS owner_id, company_id, [company_id] AS visited FROM companies
    UNION ALL
    SELECT w.owner_id, l.company_id, list_append(visited, l.company_id)
    FROM walks w JOIN corporate_links l ON l.owner_id = w.company_id
    WHERE NOT list_contains(visited, l.company_id)
)
SELECT owner_id, company_id, CAST(len(visited) - 1 AS INTEGER) AS hops,
       array_to_string(visited, '>') AS chain_ids
FROM walks
WHERE owner_id <> company_id
QUALIFY row_number() OVER (PARTITION BY owner_id, company_id ORDER BY len(visited), visited) = 1
