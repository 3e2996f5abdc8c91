SELECT company_id, company_name AS company, num_shares / 1e6 AS million_shares,
       CAST(len(person_ids) AS INTEGER) AS seat_count
FROM board_companies
