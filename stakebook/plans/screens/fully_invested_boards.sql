SELECT company_id, company_name
FROM board_companies b
WHERE NOT EXISTS (
    SELECT person_id FROM directors d WHERE d.company_id = b.company_id
    EXCEPT
    SELECT owner_id FROM long_lots l WHERE l.company_id = b.company_id
)
