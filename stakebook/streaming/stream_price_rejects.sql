SELECT DISTINCT update_id, company_id, quoted_at,
       CASE WHEN company_id IS NULL THEN 'null_company'
            WHEN company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_company'
            WHEN share_price IS NULL THEN 'null_price'
            WHEN share_price <= 0 OR NOT isfinite(share_price) THEN 'bad_price'
            ELSE 'null_time' END AS reason
FROM price_updates ANTI JOIN valid_quotes USING (update_id)
