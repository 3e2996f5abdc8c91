SELECT * FROM (
    SELECT request_id,
           unnest([
               CASE WHEN target_table IN ('persons', 'plain_companies', 'board_companies')
                     AND entity_name IS NULL THEN 'entity_name' END,
               CASE WHEN target_table = 'board_companies' AND person_ids IS NULL
                    THEN 'person_ids' END,
               CASE WHEN target_table = 'share_prices' AND share_price IS NULL
                    THEN 'share_price' END,
               CASE WHEN target_table = 'portfolios' AND company_wise_shares IS NULL
                    THEN 'company_wise_shares' END
           ]) AS column_name,
           target_table AS table_name, row_id AS row_key
    FROM requests WHERE op IN ('insert', 'update')
)
WHERE column_name IS NOT NULL
