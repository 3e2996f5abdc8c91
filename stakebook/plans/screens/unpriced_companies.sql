SELECT company_id, company_name
FROM companies c
WHERE NOT EXISTS (SELECT 1 FROM share_prices p WHERE p.company_id = c.company_id)
