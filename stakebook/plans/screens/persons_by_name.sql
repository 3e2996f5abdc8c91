SELECT person_id, person_name FROM persons ORDER BY person_name
