SELECT shares_text, count(*) AS elements,
       max(shares) FILTER (regexp_full_match(shares_text, ' *[+-]?[0-9]{1,18} *')) AS shares
FROM elements
WHERE request_id IS NULL AND shares_text IS NOT NULL
GROUP BY ALL
