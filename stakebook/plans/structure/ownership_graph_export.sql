WITH vertices AS (
    SELECT owner_id AS vertex_id, row_number() OVER (ORDER BY owner_id) - 1 AS vertex_no FROM owners
),
edges AS (
    SELECT CASE WHEN shares > 0 THEN 'holds' ELSE 'shorts' END AS edge_type, owner_id, company_id,
           TRY_CAST(sum(abs(shares)) AS BIGINT) AS total
    FROM lots SEMI JOIN companies USING (company_id) WHERE shares <> 0 GROUP BY ALL
    UNION ALL
    SELECT 'directs', person_id, company_id, NULL FROM directors SEMI JOIN persons USING (person_id)
)
SELECT edge_type, s.vertex_no AS source_no, t.vertex_no AS target_no,
       s.vertex_id AS source_id, t.vertex_id AS target_id, total AS shares
FROM edges JOIN vertices s ON s.vertex_id = owner_id JOIN vertices t ON t.vertex_id = company_id
