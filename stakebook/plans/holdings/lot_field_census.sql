SELECT field_name, count(*) AS object_count, count(*) FILTER (field_value IS NULL) AS null_count,
       count(DISTINCT row_id) AS owner_count
FROM element_fields
WHERE request_id IS NULL
GROUP BY ALL
