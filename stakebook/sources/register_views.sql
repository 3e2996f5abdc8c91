-- The views that the plain SQL statements share. A statement pays only for those it names.
WITH RECURSIVE
companies AS (
    SELECT company_id, company_name, num_shares FROM board_companies
    UNION ALL
    SELECT company_id, company_name, num_shares FROM plain_companies
    WHERE company_id NOT IN (SELECT company_id FROM board_companies)
),
owners AS (SELECT person_id AS owner_id FROM persons UNION SELECT company_id FROM companies),
seats AS (
    SELECT * FROM (SELECT company_id, unnest(person_ids) AS person_id FROM board_companies)
    WHERE person_id IS NOT NULL
),
directors AS (SELECT DISTINCT * FROM seats),
industries AS (
    SELECT DISTINCT *
    FROM (SELECT company_id, unnest(industry_names) AS industry FROM company_industries)
    WHERE industry IS NOT NULL
),
peers AS (
    SELECT DISTINCT a.company_id AS company1_id, b.company_id AS company2_id
    FROM (industries JOIN companies USING (company_id)) a
    JOIN (industries JOIN companies USING (company_id)) b
      ON a.industry = b.industry AND a.company_name <> b.company_name
),
requests AS (SELECT DISTINCT * FROM write_requests),
stored_rows AS (
    SELECT 'persons' AS target_table, person_id AS row_id, person_name AS entity_name FROM persons
    UNION ALL BY NAME
    SELECT 'plain_companies' AS target_table, company_id AS row_id, company_name AS entity_name,
           num_shares
    FROM plain_companies
    UNION ALL BY NAME
    SELECT 'board_companies' AS target_table, company_id AS row_id, company_name AS entity_name,
           num_shares, person_ids
    FROM board_companies
    UNION ALL BY NAME
    SELECT 'share_prices' AS target_table, company_id AS row_id, share_price FROM share_prices
    UNION ALL BY NAME
    SELECT 'company_industries' AS target_table, company_id AS row_id, industry_names
    FROM company_industries
    UNION ALL BY NAME
    SELECT 'portfolios' AS target_table, owner_id AS row_id, company_wise_shares FROM portfolios
),
checked_rows AS (
    SELECT * FROM requests WHERE op IN ('insert', 'update')
    UNION ALL BY NAME
    SELECT * FROM stored_rows
),
-- DuckDB also takes trailing commas, NaN and Infinity for JSON; the pattern rules those out.
element_objects AS (
    SELECT *,
           CASE WHEN json_valid(element_text) AND regexp_matches(element_text, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(element_text, '"([^"\\]|\\.)*"', '""', 'g'),
                                        '(?i),\s*[}\]]|nan|inf')
                THEN element_text END AS json_text
    FROM (
        SELECT request_id, row_id, unnest(company_wise_shares) AS element_text,
               CAST(generate_subscripts(company_wise_shares, 1) AS INTEGER) AS element_no
        FROM checked_rows WHERE target_table = 'portfolios'
    )
),
element_fields AS (
    SELECT request_id, row_id, element_no, field.key AS field_name,
           CASE WHEN field.type <> 'NULL' THEN field.value ->> '$' END AS field_value
    FROM element_objects, json_each(json_text) AS field
    QUALIFY row_number() OVER (
        PARTITION BY request_id, row_id, element_no, field.key ORDER BY field.id DESC) = 1
),
element_texts AS (
    SELECT request_id, row_id, element_no,
           max(element_text) AS element_text, max(json_text) AS json_text,
           max(field_value) FILTER (field_name = 'CompanyId') AS company_id,
           max(field_value) FILTER (field_name = 'SharesOwned') AS shares_text
    FROM (SELECT * FROM element_objects UNION ALL BY NAME SELECT * FROM element_fields)
    GROUP BY ALL
),
elements AS (
    SELECT *,
           CASE WHEN json_text IS NULL THEN 'not_object'
                WHEN company_id IS NULL THEN 'no_company'
                WHEN NOT regexp_full_match(shares_text, ' *[+-]?[0-9]{1,18} *') THEN 'bad_shares'
           END AS problem,
           TRY_CAST(shares_text AS BIGINT) AS shares
    FROM element_texts
),
lots AS (
    SELECT row_id AS owner_id, element_no, company_id, shares
    FROM elements WHERE request_id IS NULL AND problem IS NULL
),
long_lots AS (SELECT * FROM lots WHERE shares > 0),
holdings AS (
    SELECT owner_id, company_id, CAST(sum(shares) AS BIGINT) AS shares FROM long_lots GROUP BY ALL
),
corporate_links AS (
    SELECT owner_id, company_id FROM holdings
    WHERE owner_id IN (SELECT company_id FROM companies)
      AND company_id IN (SELECT company_id FROM companies)
),
reach AS (
    SELECT * FROM corporate_links
    UNION
    SELECT r.owner_id, l.company_id FROM reach r JOIN corporate_links l ON l.owner_id = r.company_id
),
-- Fractions are whole numbers of 1e-8; (2a + b) // 2b is a / b rounded half up.
issued_lots AS (
    SELECT owner_id, element_no, company_id, CAST(shares AS HUGEINT) AS held,
           CAST(num_shares AS HUGEINT) AS issued,
           (2 * held * 100000000 + issued) // (2 * issued) AS units
    FROM long_lots JOIN companies USING (company_id) WHERE num_shares > 0
),
stakes AS (
    SELECT owner_id, company_id, units FROM issued_lots
    UNION
    SELECT s.owner_id, l.company_id, (2 * held * s.units + issued) // (2 * issued)
    FROM stakes s JOIN issued_lots l ON l.owner_id = s.company_id
),
personal_stakes AS (
    SELECT owner_id AS person_id, company_id, sum(units) AS units
    FROM stakes WHERE owner_id IN (SELECT person_id FROM persons) GROUP BY ALL
),
votes AS (
    SELECT * FROM holdings JOIN companies USING (company_id)
    WHERE num_shares > 0 AND owner_id <> company_id
),
parents AS (
    SELECT company_id, first(owner_id ORDER BY shares DESC, owner_id) AS parent_id
    FROM votes WHERE 2 * CAST(shares AS HUGEINT) > num_shares GROUP BY ALL
),
parent_lines AS (
    SELECT company_id, company_id AS top_id, [company_id] AS visited FROM companies
    UNION ALL
    SELECT l.company_id, parent_id, list_append(visited, parent_id)
    FROM parent_lines l JOIN parents p ON p.company_id = top_id
    WHERE NOT list_contains(visited, parent_id)
),
ultimates AS (
    SELECT company_id, top_id AS ultimate_id, CAST(len(visited) - 1 AS INTEGER) AS hops
    FROM parent_lines WHERE top_id NOT IN (SELECT company_id FROM parents)
),
judged_references AS (
    SELECT DISTINCT *, NOT coalesce(CASE rule_name
        WHEN 'board_persons' THEN target_id IN (SELECT person_id FROM persons)
        WHEN 'ownership_owner' THEN target_id IN (SELECT owner_id FROM owners)
        ELSE target_id IN (SELECT company_id FROM companies) END, false) AS dangles
    FROM (
        SELECT 'price_company', company_id, company_id FROM share_prices
        UNION ALL SELECT 'industry_company', company_id, company_id FROM company_industries
        UNION ALL SELECT 'ownership_owner', owner_id, owner_id FROM portfolios
        UNION ALL SELECT 'board_persons', company_id, unnest(person_ids) FROM board_companies
        UNION ALL SELECT 'holding_company', owner_id, company_id FROM lots
    ) AS named(rule_name, row_key, target_id)
),
-- Each step restates the whole relation of the owners for whom it has just grown.
spheres AS (
    SELECT DISTINCT owner_id, [owner_id] AS voters FROM votes
    UNION
    SELECT owner_id, list_sort(list_append(list(company_id), owner_id))
    FROM (
        SELECT s.owner_id, v.company_id
        FROM (SELECT owner_id, unnest(voters) AS voter FROM spheres) s
        JOIN votes v ON v.owner_id = voter AND v.company_id <> s.owner_id
        GROUP BY s.owner_id, v.company_id, num_shares
        HAVING 2 * sum(shares) > num_shares
    )
    GROUP BY owner_id
),
commanded AS (
    SELECT s.owner_id, v.company_id,
           coalesce(max(shares) FILTER (voter = s.owner_id), 0) AS direct_shares,
           CAST(sum(shares) AS BIGINT) AS commanded_shares
    FROM (SELECT DISTINCT owner_id, unnest(voters) AS voter FROM spheres) s
    JOIN votes v ON v.owner_id = voter AND v.company_id <> s.owner_id
    GROUP BY s.owner_id, v.company_id, num_shares
    HAVING 2 * sum(shares) > num_shares
),
valid_quotes AS (
    SELECT DISTINCT * FROM price_updates
    WHERE company_id IN (SELECT company_id FROM companies)
      AND isfinite(share_price) AND share_price > 0 AND quoted_at IS NOT NULL
),
latest_quotes AS (
    SELECT * FROM valid_quotes
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY quoted_at DESC, update_id DESC) = 1
),
valid_filings AS (
    SELECT DISTINCT * FROM lot_filings
    WHERE owner_id IN (SELECT owner_id FROM owners)
      AND company_id IN (SELECT company_id FROM companies)
      AND shares IS NOT NULL AND filed_at IS NOT NULL
),
daily_quotes AS (
    SELECT company_id, CAST(quoted_at AS DATE) AS trading_day, count(*) AS updates,
           last(share_price ORDER BY quoted_at, update_id) AS last_price
    FROM valid_quotes GROUP BY ALL
),
closes AS (
    SELECT company_id, trading_day, coalesce(updates, 0) AS updates,
           coalesce(last_value(last_price IGNORE NULLS)
                        OVER (PARTITION BY company_id ORDER BY trading_day),
                    share_price) AS close_price
    FROM (SELECT company_id, unnest((SELECT list(DISTINCT trading_day) FROM daily_quotes))
                 AS trading_day
          FROM (SELECT company_id FROM companies UNION SELECT company_id FROM share_prices))
    LEFT JOIN daily_quotes USING (company_id, trading_day)
    LEFT JOIN share_prices USING (company_id)
    QUALIFY close_price IS NOT NULL
),
-- Inserts and updates, with what is wrong with each when judged against the stored tables.
judged_requests AS (
    SELECT *,
           coalesce(row_id IS NULL OR length(row_id) > 5, false) AS bad_id,
           coalesce(target_table = 'board_companies'
                    AND list_max([length(seat) FOR seat IN person_ids]) > 5, false) AS long_seat,
           coalesce(CASE target_table
               WHEN 'share_prices' THEN share_price IS NULL OR NOT isfinite(share_price)
                    OR share_price <= 0 OR row_id NOT IN (SELECT company_id FROM companies)
               WHEN 'company_industries' THEN row_id NOT IN (SELECT company_id FROM companies)
                    OR list_max([length(name) FOR name IN industry_names]) > 50
               WHEN 'portfolios' THEN company_wise_shares IS NULL
                    OR row_id NOT IN (SELECT owner_id FROM owners)
                    OR request_id IN (
                        SELECT request_id FROM elements
                        WHERE problem IS NOT NULL
                           OR company_id NOT IN (SELECT company_id FROM companies))
               ELSE entity_name IS NULL OR length(entity_name) > 50
                    OR (target_table <> 'persons' AND num_shares <= 0)
                    OR (target_table = 'board_companies' AND (person_ids IS NULL OR request_id IN (
                        SELECT request_id
                        FROM (SELECT request_id, unnest(person_ids) AS person_id FROM requests)
                        ANTI JOIN persons USING (person_id))))
           END, false) AS bad_content,
           CASE WHEN target_table IN ('persons', 'plain_companies', 'board_companies')
                THEN 'entities' ELSE target_table END AS key_space
    FROM requests
    WHERE op IN ('insert', 'update')
      AND target_table IN ('persons', 'plain_companies', 'board_companies', 'share_prices',
                           'company_industries', 'portfolios')
),
judged_inserts AS (
    SELECT *,
           bad_id OR bad_content
           OR request_id > min(request_id) OVER (PARTITION BY key_space, row_id)
           OR EXISTS (SELECT 1 FROM stored_rows s
                      WHERE s.row_id = r.row_id AND s.target_table = r.target_table)
           OR (key_space = 'entities' AND row_id IN (SELECT owner_id FROM owners)) AS bad
    FROM judged_requests r WHERE op = 'insert'
),
-- In both views of the rows afterwards, the requests for each key space form a batch of their own.
rows_after_inserts AS (
    SELECT * FROM stored_rows
    UNION ALL BY NAME
    SELECT * FROM judged_inserts
    QUALIFY NOT bool_or(bad) OVER (PARTITION BY statement_id, key_space)
),
matching_updates AS (
    SELECT *, bad_content OR (key_space = 'entities' AND (bad_id OR long_seat)) AS bad
    FROM judged_requests SEMI JOIN stored_rows USING (target_table, row_id)
    WHERE op = 'update'
),
rows_after_updates AS (
    SELECT * FROM (
        SELECT * FROM stored_rows
        UNION ALL BY NAME
        SELECT * FROM matching_updates
        QUALIFY NOT bool_or(bad) OVER (PARTITION BY statement_id, key_space)
    )
    QUALIFY row_number() OVER (
        PARTITION BY target_table, row_id
        ORDER BY statement_id DESC NULLS LAST, request_id DESC) = 1
)
