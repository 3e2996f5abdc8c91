SELECT company1_id AS board_id, d.person_id, company2_id AS rival_id, shares,
       EXISTS (SELECT 1 FROM directors r
               WHERE r.company_id = company2_id AND r.person_id = d.person_id) AS on_rival_board
FROM peers
JOIN directors d ON d.company_id = company1_id
JOIN holdings h ON h.owner_id = d.person_id AND h.company_id = company2_id
