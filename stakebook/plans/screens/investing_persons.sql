SELECT person_id, person_name
FROM persons
WHERE EXISTS (SELECT 1 FROM long_lots WHERE owner_id = person_id)
