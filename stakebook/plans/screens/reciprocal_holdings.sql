WITH held AS (SELECT * FROM holdings SEMI JOIN corporate_links USING (owner_id, company_id))
SELECT a.*, b.shares AS shares_held_back
FROM held a JOIN held b ON b.owner_id = a.company_id AND b.company_id = a.owner_id
WHERE a.owner_id <> a.company_id
