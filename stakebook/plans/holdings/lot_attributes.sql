WITH RECURSIVE nodes AS (
    SELECT row_id AS owner_id, element_no, '' AS field_path, CAST(json_text AS JSON) AS node
    FROM elements WHERE request_id IS NULL AND problem IS NULL
    UNION ALL
    SELECT owner_id, element_no,
           field_path || '/' || replace(replace(member.key, '~', '~0'), '/', '~1'), member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
      AND (field_path <> '' OR member.key NOT IN ('CompanyId', 'SharesOwned'))
    QUALIFY row_number() OVER (
        PARTITION BY owner_id, element_no, field_path, member.key ORDER BY member.id DESC) = 1
)
SELECT owner_id, element_no, field_path,
       CASE coalesce(json_type(node), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type,
       CASE WHEN value_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
       CASE WHEN value_type = 'number' THEN CAST(node ->> '$' AS DOUBLE) END AS number_value
FROM nodes
WHERE coalesce(json_type(node) NOT IN ('OBJECT', 'ARRAY') OR node IN ('{}', '[]'), true)
