SELECT company_id, parent_id, ultimate_id, hops
FROM companies LEFT JOIN parents USING (company_id) LEFT JOIN ultimates USING (company_id)
