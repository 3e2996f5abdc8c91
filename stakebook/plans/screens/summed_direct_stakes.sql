SELECT owner_id, company_id, sum(units) / 1e8 AS fraction
FROM issued_lots
WHERE units > 0
GROUP BY ALL
