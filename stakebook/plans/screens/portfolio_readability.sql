SELECT owner_id, CAST(len(company_wise_shares) AS INTEGER) AS element_count,
       CAST(element_count - (SELECT count(*) FROM lots l WHERE l.owner_id = p.owner_id) AS INTEGER)
           AS unreadable_count
FROM portfolios p
