SELECT band, from_percent, count(percentage) AS holdings
FROM (VALUES ('undisclosed', 0, 3), ('notifiable', 3, 5), ('substantial', 5, 10),
             ('significant', 10, 25), ('blocking', 25, 50), ('controlling', 50, NULL))
     AS bands(band, from_percent, below_percent)
LEFT JOIN (SELECT sum(units) / 1e6 AS percentage FROM issued_lots WHERE units > 0
           GROUP BY owner_id, company_id)
       ON percentage >= from_percent AND coalesce(percentage < below_percent, true)
GROUP BY ALL
