SELECT company_id, CAST(filed_at AS DATE) AS filing_day, count(*) AS filings,
       count(DISTINCT owner_id) AS directors,
       CAST(coalesce(sum(shares) FILTER (shares > 0), 0) AS BIGINT) AS long_shares,
       CAST(coalesce(-sum(shares) FILTER (shares < 0), 0) AS BIGINT) AS short_shares
FROM (SELECT DISTINCT * FROM lot_filings) JOIN directors USING (company_id)
WHERE owner_id = person_id AND shares IS NOT NULL AND filed_at IS NOT NULL
GROUP BY ALL
