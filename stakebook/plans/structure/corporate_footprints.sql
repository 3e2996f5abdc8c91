SELECT company_id, count(held) AS holds, count(holder) AS held_by
FROM (
    SELECT owner_id AS company_id, nullif(reach.company_id, owner_id) AS held, NULL AS holder
    FROM reach
    UNION ALL
    SELECT company_id, NULL, nullif(owner_id, company_id) FROM reach
)
GROUP BY company_id
