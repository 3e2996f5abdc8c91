SELECT company_id, max(shares) AS max_shares
FROM seats JOIN long_lots USING (company_id)
WHERE owner_id = person_id
GROUP BY ALL
