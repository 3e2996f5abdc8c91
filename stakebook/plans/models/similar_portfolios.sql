WITH entries AS (
    SELECT owner_id, company_id, count(*) OVER (PARTITION BY owner_id) AS breadth
    FROM holdings QUALIFY breadth >= 5
)
SELECT a.owner_id AS owner1_id, b.owner_id AS owner2_id, count(*) AS common_companies,
       count(*) / (a.breadth + b.breadth - count(*)) AS similarity
FROM entries a JOIN entries b ON a.company_id = b.company_id AND a.owner_id < b.owner_id
GROUP BY a.owner_id, b.owner_id, a.breadth, b.breadth
HAVING 5 * count(*) >= 4 * (a.breadth + b.breadth - count(*))
