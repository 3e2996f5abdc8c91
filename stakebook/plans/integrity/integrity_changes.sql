SELECT rule_name, row_key, target_id,
       CASE WHEN bool_or(dangles AND later) THEN 'broken' ELSE 'mended' END AS outcome,
       CASE WHEN count(*) = 2 THEN 'target' ELSE 'reference' END AS cause
FROM (
    SELECT *, false AS later FROM judged_references
    UNION ALL
    SELECT *, true FROM in_later_state(judged_references)
)
GROUP BY rule_name, row_key, target_id
HAVING count_if(dangles) = 1
