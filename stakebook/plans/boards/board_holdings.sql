SELECT company_id, person_id, shares, max(shares) OVER (PARTITION BY company_id) AS max_shares
FROM seats JOIN long_lots USING (company_id)
WHERE owner_id = person_id
