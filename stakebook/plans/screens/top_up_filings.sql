SELECT DISTINCT filing_id, owner_id, company_id, f.shares, h.shares AS shares_held
FROM lot_filings f JOIN holdings h USING (owner_id, company_id)
WHERE f.shares > 0
