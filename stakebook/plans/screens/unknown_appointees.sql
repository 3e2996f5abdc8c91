SELECT company_id, person_id
FROM board_appointments
WHERE person_id NOT IN (SELECT person_id FROM persons)
