WITH board_lots AS (
    SELECT d.company_id AS board_id, person_id, l.company_id AS held_id,
           min(shares) AS smallest, max(shares) AS largest
    FROM directors d JOIN long_lots l ON owner_id = person_id
    GROUP BY ALL
),
facing AS (
    SELECT company1_id AS board_id, person_id FROM peers JOIN directors ON company_id = company2_id
)
SELECT * FROM facing
EXCEPT
SELECT facing.board_id, facing.person_id
FROM facing JOIN board_lots theirs USING (person_id)
ANTI JOIN board_lots ours
  ON ours.board_id = facing.board_id AND ours.held_id = theirs.held_id
 AND ours.largest >= theirs.smallest
