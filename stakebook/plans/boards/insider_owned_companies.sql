SELECT company_name AS company
FROM board_companies b
SEMI JOIN long_lots l
  ON l.company_id = b.company_id AND list_contains(person_ids, owner_id) AND shares <> num_shares
ORDER BY company
