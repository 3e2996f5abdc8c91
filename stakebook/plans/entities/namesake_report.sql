SELECT *, count(*) OVER same_name AS bearers, min(entity_id) OVER same_name AS first_id
FROM (
    SELECT 'person' AS entity_kind, person_id AS entity_id, person_name AS entity_name FROM persons
    UNION ALL
    SELECT 'company', company_id, company_name FROM companies
)
WINDOW same_name AS (PARTITION BY entity_kind, entity_name)
QUALIFY bearers > 1
