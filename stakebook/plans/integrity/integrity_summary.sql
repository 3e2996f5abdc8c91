WITH entities AS (
    SELECT * FROM stored_rows
    WHERE target_table IN ('persons', 'plain_companies', 'board_companies')
),
breaches AS (
    SELECT target_table, row_id, 'primary_key' AS rule FROM entities
    QUALIFY count(*) OVER (PARTITION BY row_id) > 1
    UNION
    SELECT target_table, row_id, 'positive' FROM stored_rows
    WHERE num_shares <= 0 OR share_price <= 0 OR NOT isfinite(share_price)
    UNION
    SELECT target_table, row_id, 'max_length' FROM stored_rows
    WHERE list_max([length(id) FOR id IN list_append(person_ids, row_id)]) > 5
       OR list_max([length(name) FOR name IN list_append(industry_names, entity_name)]) > 50
    UNION
    SELECT 'share_prices', company_id, 'price_company'
    FROM share_prices ANTI JOIN companies USING (company_id)
    UNION
    SELECT 'company_industries', company_id, 'industry_company'
    FROM company_industries ANTI JOIN companies USING (company_id)
    UNION
    SELECT 'board_companies', company_id, 'board_persons'
    FROM (SELECT company_id, unnest(person_ids) AS person_id FROM board_companies)
    ANTI JOIN persons USING (person_id)
    UNION
    SELECT 'portfolios', owner_id, 'ownership_owner'
    FROM portfolios ANTI JOIN owners USING (owner_id)
    UNION
    SELECT 'portfolios', row_id, 'lot_format'
    FROM elements WHERE request_id IS NULL AND problem IS NOT NULL
    UNION
    SELECT 'portfolios', owner_id, 'holding_company'
    FROM lots ANTI JOIN companies USING (company_id)
)
SELECT target_table AS table_name, rule, count(*) AS broken_rows, min(row_id) AS first_key
FROM breaches
GROUP BY ALL
