SELECT request_id, row_id AS row_key, element_no, element_text, problem AS reason
FROM elements
WHERE problem IS NOT NULL
