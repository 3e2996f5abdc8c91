WITH RECURSIVE ties AS (
    SELECT unnest([owner_id, company_id]) AS one, unnest([company_id, owner_id]) AS other
    FROM holdings JOIN companies USING (company_id)
    WHERE owner_id IN (SELECT company_id FROM companies)
      AND num_shares > 0 AND 10 * CAST(shares AS HUGEINT) > num_shares
),
connected AS (
    SELECT company_id, company_id AS fellow FROM companies
    UNION
    SELECT company_id, other FROM connected JOIN ties ON one = fellow
)
SELECT company_id, min(fellow) AS group_id, count(*) AS group_size FROM connected GROUP BY ALL
