SELECT company_id, num_shares
FROM companies c
WHERE EXISTS (SELECT 1 FROM issued_lots l WHERE l.company_id = c.company_id AND 20 * held >= issued)
