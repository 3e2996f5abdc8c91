SELECT CASE WHEN target_table IN ('persons', 'plain_companies', 'board_companies')
            THEN 'entities' ELSE target_table END AS key_space,
       row_id AS row_key, count(*) FILTER (request_id IS NULL) AS stored_rows,
       count(request_id) AS incoming_rows
FROM (SELECT target_table, row_id, request_id FROM judged_inserts
      UNION ALL
      SELECT target_table, row_id, NULL FROM stored_rows)
GROUP BY ALL
HAVING row_id IS NULL OR count(*) > 1
