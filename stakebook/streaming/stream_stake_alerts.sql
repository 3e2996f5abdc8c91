SELECT owner_id, company_id, filing_id, filed_at,
       CAST(coalesce(h.shares, 0) + sum(f.shares) OVER in_order AS BIGINT) AS shares_after
FROM valid_filings f
JOIN companies USING (company_id)
LEFT JOIN holdings h USING (owner_id, company_id)
WHERE f.shares > 0 AND num_shares > 0
WINDOW in_order AS (PARTITION BY owner_id, company_id ORDER BY filed_at, filing_id)
QUALIFY 10 * CAST(shares_after AS HUGEINT) > num_shares
    AND 10 * CAST(shares_after - f.shares AS HUGEINT) <= num_shares
