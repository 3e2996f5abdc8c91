SELECT owner_id, company_id, ((sum(units) + 50) // 100) / 1e4 AS percentage
FROM issued_lots
WHERE units > 0
GROUP BY ALL
