SELECT owner_id, element_no, company_id, units / 1e8 AS fraction FROM issued_lots
