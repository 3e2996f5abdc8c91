SELECT statement_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
       min(request_id) FILTER (bad) AS first_bad_request, NOT bool_or(bad) AS passed
FROM (SELECT *, bad_id OR long_seat OR bad_content AS bad FROM judged_requests)
GROUP BY ALL
