SELECT person_id FROM directors EXCEPT SELECT owner_id FROM long_lots
