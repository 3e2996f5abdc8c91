SELECT DISTINCT a.owner_id, a.company_id AS via_id, b.company_id,
       ((2 * b.held * a.units + b.issued) // (2 * b.issued)) / 1e8 AS fraction
FROM issued_lots a JOIN issued_lots b ON b.owner_id = a.company_id
WHERE fraction > 0
