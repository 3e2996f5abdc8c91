SELECT 'share_prices' AS table_name, company_id AS row_key, CAST(NULL AS INTEGER) AS element_no,
       'price_company' AS rule
FROM share_prices ANTI JOIN companies USING (company_id)
UNION ALL
SELECT 'company_industries', company_id, NULL, 'industry_company'
FROM company_industries ANTI JOIN companies USING (company_id)
UNION ALL
SELECT 'portfolios', owner_id, NULL, 'ownership_owner'
FROM portfolios ANTI JOIN owners USING (owner_id)
UNION ALL
SELECT 'board_companies', company_id, seat_no, 'board_persons'
FROM (SELECT company_id, CAST(generate_subscripts(person_ids, 1) AS INTEGER) AS seat_no,
             unnest(person_ids) AS person_id
      FROM board_companies)
ANTI JOIN persons USING (person_id)
UNION ALL
SELECT 'portfolios', row_id, element_no,
       CASE WHEN problem IS NULL THEN 'holding_company' ELSE 'lot_format' END
FROM elements
WHERE request_id IS NULL
  AND (problem IS NOT NULL OR company_id NOT IN (SELECT company_id FROM companies))
