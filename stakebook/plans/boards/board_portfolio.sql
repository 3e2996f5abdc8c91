SELECT s.company_id AS board_id, person_id, l.company_id, shares
FROM seats s JOIN lots l ON owner_id = person_id
