SELECT * FROM lots WHERE shares > 0 AND owner_id = company_id
