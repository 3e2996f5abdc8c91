WITH good_persons AS (
    SELECT person_id AS id FROM persons WHERE length(person_id) <= 5 AND length(person_name) <= 50
),
sound_companies AS (
    SELECT * FROM stored_rows
    WHERE length(row_id) <= 5 AND length(entity_name) <= 50 AND coalesce(num_shares, 1) > 0
      AND row_id NOT IN (SELECT id FROM good_persons)
),
good_boards AS (
    SELECT row_id AS id, len(person_ids) AS items FROM sound_companies
    WHERE target_table = 'board_companies' AND row_id NOT IN (
        SELECT company_id FROM (SELECT company_id, unnest(person_ids) AS id FROM board_companies)
        ANTI JOIN good_persons USING (id))
),
good_plain AS (
    SELECT row_id AS id FROM sound_companies
    WHERE target_table = 'plain_companies' AND row_id NOT IN (SELECT id FROM good_boards)
),
good_companies AS (SELECT id FROM good_boards UNION ALL SELECT id FROM good_plain),
loaded AS (
    SELECT 'persons' AS table_name, count(*) AS rows_loaded, 0 AS items FROM good_persons
    UNION ALL
    SELECT 'board_companies', count(*), sum(items) FROM good_boards
    UNION ALL
    SELECT 'plain_companies', count(*), 0 FROM good_plain
    UNION ALL
    SELECT 'share_prices', count(*), 0 FROM share_prices
    WHERE company_id IN (SELECT id FROM good_companies)
      AND isfinite(share_price) AND share_price > 0
    UNION ALL
    SELECT 'company_industries', count(*), sum(len(industry_names)) FROM company_industries
    WHERE company_id IN (SELECT id FROM good_companies)
      AND company_id NOT IN (SELECT company_id FROM industries WHERE length(industry) > 50)
    UNION ALL
    SELECT 'portfolios', count(*), sum(len(company_wise_shares)) FROM portfolios
    WHERE owner_id IN (SELECT id FROM good_persons UNION ALL SELECT id FROM good_companies)
      AND owner_id NOT IN (
          SELECT row_id FROM elements
          WHERE request_id IS NULL
            AND (problem IS NOT NULL OR company_id NOT IN (SELECT id FROM good_companies)))
)
SELECT table_name, count(row_id) AS rows_read, rows_loaded,
       count(row_id) - rows_loaded AS rows_quarantined,
       CAST(coalesce(items, 0) AS BIGINT) AS elements_loaded
FROM loaded LEFT JOIN stored_rows ON target_table = table_name
GROUP BY table_name, rows_loaded, items
