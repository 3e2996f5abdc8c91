SELECT row_id AS owner_id, element_no, field_name, field_value
FROM element_fields
WHERE request_id IS NULL
