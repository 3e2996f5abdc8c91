SELECT owner_id, company_id, sum(units) / 1e8 AS fraction
FROM issued_lots
GROUP BY ALL
HAVING sum(units) > 10000000
