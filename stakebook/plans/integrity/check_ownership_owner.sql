SELECT request_id, row_id AS row_key, CAST(len(company_wise_shares) AS INTEGER) AS element_count
FROM checked_rows ANTI JOIN owners ON owner_id = row_id
WHERE target_table = 'portfolios'
