WITH pairs AS (
    SELECT a.company_id AS company1_id, b.company_id AS company2_id, count(*) AS shared_directors
    FROM directors a JOIN directors b ON a.person_id = b.person_id AND a.company_id < b.company_id
    GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM industries a JOIN industries b USING (industry)
                  WHERE a.company_id = company1_id AND b.company_id = company2_id) AS same_industry
FROM pairs
