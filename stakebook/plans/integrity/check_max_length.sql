WITH texts AS (
    SELECT *, 'id' AS field_name, NULL AS place, row_id AS measured FROM checked_rows
    WHERE target_table IN ('persons', 'plain_companies', 'board_companies', 'share_prices',
                           'company_industries', 'portfolios')
    UNION ALL
    SELECT *, 'name', NULL, entity_name FROM checked_rows
    WHERE target_table IN ('persons', 'plain_companies', 'board_companies')
    UNION ALL
    SELECT *, 'seat', generate_subscripts(person_ids, 1), unnest(person_ids) FROM checked_rows
    WHERE target_table = 'board_companies'
    UNION ALL
    SELECT *, 'industry', generate_subscripts(industry_names, 1), unnest(industry_names)
    FROM checked_rows WHERE target_table = 'company_industries'
)
SELECT target_table AS table_name, request_id, row_id AS row_key, field_name,
       CAST(place AS INTEGER) AS element_no, CAST(length(measured) AS INTEGER) AS char_count
FROM texts
WHERE char_count > CASE WHEN field_name IN ('id', 'seat') THEN 5 ELSE 50 END
