SELECT target_table AS table_name, row_id AS entity_id, entity_name,
       CASE WHEN target_table <> 'persons' THEN num_shares END AS num_shares,
       CASE WHEN target_table = 'board_companies' THEN CAST(len(person_ids) AS INTEGER) END
           AS seat_count,
       statement_id
FROM rows_after_inserts
WHERE target_table IN ('persons', 'plain_companies', 'board_companies')
