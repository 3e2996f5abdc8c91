SELECT owner_id, company_id, units / 1e8 AS fraction FROM stakes WHERE units > 0
