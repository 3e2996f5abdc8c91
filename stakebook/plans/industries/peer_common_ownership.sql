WITH fractions AS (
    SELECT owner_id, company_id, shares / num_shares AS fraction
    FROM holdings JOIN companies USING (company_id) WHERE num_shares > 0
)
SELECT company1_id, company2_id, count(*) AS common_holders,
       sum(least(a.fraction, b.fraction)) AS overlap
FROM peers
JOIN fractions a ON a.company_id = company1_id
JOIN fractions b ON b.company_id = company2_id AND b.owner_id = a.owner_id
WHERE company1_id < company2_id
GROUP BY ALL
