SELECT b.company_id, count(DISTINCT person_id) AS directors,
       count(DISTINCT person_id) FILTER (shares > 0) AS long_directors,
       count(DISTINCT person_id) FILTER (shares < 0) AS short_directors,
       CAST(coalesce(sum(shares) FILTER (shares > 0), 0) AS BIGINT) AS insider_shares,
       CASE WHEN num_shares > 0 THEN insider_shares / num_shares END AS insider_fraction
FROM board_companies b
LEFT JOIN directors USING (company_id)
LEFT JOIN lots l ON l.company_id = b.company_id AND owner_id = person_id
GROUP BY b.company_id, num_shares
