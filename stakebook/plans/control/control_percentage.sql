SELECT person_name AS person, company_name AS company,
       ((sum(units) + 50) // 100) / 1e4 AS percentage
FROM stakes JOIN companies USING (company_id) JOIN persons ON person_id = owner_id
GROUP BY ALL
HAVING sum(units) > 10000000
ORDER BY person, company
