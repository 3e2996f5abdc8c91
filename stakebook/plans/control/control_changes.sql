SELECT person_id, company_id, earlier / 1e6 AS percentage_before, later / 1e6 AS percentage_after,
       CASE WHEN earlier <= 10000000 THEN 'gained' WHEN later <= 10000000 THEN 'lost'
            WHEN later > earlier THEN 'raised' ELSE 'lowered' END AS outcome
FROM (
    SELECT person_id, company_id, coalesce(a.units, 0) AS earlier, coalesce(b.units, 0) AS later
    FROM personal_stakes a FULL JOIN in_later_state(personal_stakes) b USING (person_id, company_id)
)
WHERE earlier <> later AND greatest(earlier, later) > 10000000
