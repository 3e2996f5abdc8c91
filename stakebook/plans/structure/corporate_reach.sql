SELECT owner_id, company_id FROM reach
