SELECT r.row_id AS owner_id, CAST(len(company_wise_shares) AS INTEGER) AS element_count,
       CAST(coalesce(sum(shares) FILTER (problem IS NULL AND shares > 0), 0) AS BIGINT)
           AS long_shares,
       statement_id
FROM rows_after_inserts r
LEFT JOIN elements e ON e.row_id = r.row_id AND e.request_id IS NOT DISTINCT FROM r.request_id
WHERE target_table = 'portfolios'
GROUP BY ALL
