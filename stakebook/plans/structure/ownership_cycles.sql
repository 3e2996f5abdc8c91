SELECT a.owner_id AS company_id, min(a.company_id) AS ring_id, count(*) AS ring_size,
       a.owner_id IN (SELECT owner_id FROM corporate_links WHERE owner_id = company_id)
           AS holds_itself
FROM reach a JOIN reach b ON b.owner_id = a.company_id AND b.company_id = a.owner_id
GROUP BY a.owner_id
