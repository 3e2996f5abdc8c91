WITH board_lots AS (
    SELECT d.company_id AS board_id, person_id, l.company_id AS held_id,
           min(shares) AS smallest, max(shares) AS largest
    FROM directors d JOIN long_lots l ON owner_id = person_id
    GROUP BY ALL
),
unmatched AS (
    SELECT company1_id, company2_id
    FROM peers JOIN board_lots theirs ON theirs.board_id = company2_id
    ANTI JOIN board_lots ours
      ON ours.board_id = company1_id AND ours.held_id = theirs.held_id
     AND ours.largest >= theirs.smallest
)
SELECT a.company_name AS company1, b.company_name AS company2
FROM (SELECT * FROM peers EXCEPT SELECT * FROM unmatched)
JOIN companies a ON a.company_id = company1_id
JOIN companies b ON b.company_id = company2_id
ORDER BY company1, company2
