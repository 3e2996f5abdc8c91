SELECT row_id AS company_id, CAST(len(industry_names) AS INTEGER) AS industry_count,
       CASE WHEN industry_names IS NOT NULL
            THEN coalesce(list_aggregate(industry_names, 'string_agg', '|'), '') END AS industries,
       statement_id
FROM rows_after_inserts
WHERE target_table = 'company_industries'
