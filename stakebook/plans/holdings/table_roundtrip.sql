SELECT owner_id, element_no, company_id, shares FROM lots
