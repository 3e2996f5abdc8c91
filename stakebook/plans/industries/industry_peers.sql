SELECT company1_id, company2_id FROM peers
