WITH qualified AS (
    SELECT company_id, owner_id AS person_id,
           CASE WHEN percentage IS NULL THEN 'control' ELSE 'ownership' END AS basis, percentage
    FROM (SELECT owner_id, company_id, sum(units) / 1e6 AS percentage
          FROM stakes GROUP BY ALL HAVING sum(units) > 25000000)
    FULL JOIN commanded USING (owner_id, company_id)
    WHERE owner_id IN (SELECT person_id FROM persons)
),
named AS (
    SELECT * FROM qualified
    UNION ALL
    SELECT company_id, person_id, 'board', NULL FROM directors
    WHERE person_id IN (SELECT person_id FROM persons)
      AND company_id NOT IN (SELECT company_id FROM qualified)
)
SELECT company_id, person_id, coalesce(basis, 'none') AS basis, percentage
FROM companies LEFT JOIN named USING (company_id)
