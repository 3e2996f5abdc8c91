SELECT company_id, CAST(place AS INTEGER) AS seat_no, person_id, person_name
FROM (SELECT company_id, generate_subscripts(person_ids, 1) AS place,
             unnest(person_ids) AS person_id
      FROM board_companies)
JOIN persons USING (person_id)
