SELECT DISTINCT filing_id,
       ((2 * CAST(shares AS HUGEINT) * 100000000 + num_shares)
            // (2 * CAST(num_shares AS HUGEINT))) / 1e8 AS fraction
FROM lot_filings JOIN companies USING (company_id)
WHERE shares > 0 AND num_shares > 0
