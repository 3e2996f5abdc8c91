SELECT companies, count(*) AS owners
FROM (SELECT count(DISTINCT company_id) AS companies FROM long_lots GROUP BY owner_id)
GROUP BY ALL
