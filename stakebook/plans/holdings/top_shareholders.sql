SELECT company_id, owner_id, shares,
       CAST(rank() OVER (PARTITION BY company_id ORDER BY shares DESC) AS INTEGER) AS holder_rank,
       CASE WHEN num_shares > 0 THEN shares / num_shares END AS fraction
FROM holdings JOIN companies USING (company_id)
QUALIFY holder_rank <= 10
