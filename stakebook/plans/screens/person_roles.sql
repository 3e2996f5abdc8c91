SELECT person_id,
       concat_ws(',',
           CASE WHEN person_id IN (SELECT person_id FROM directors) THEN 'director' END,
           CASE WHEN person_id IN (SELECT owner_id FROM portfolios) THEN 'owner' END) AS roles
FROM persons
