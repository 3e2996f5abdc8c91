WITH doomed AS (
    SELECT DISTINCT row_id, row_id IN (SELECT company_id FROM share_prices) AS has_price,
           row_id IN (SELECT company_id FROM company_industries) AS has_industries
    FROM requests
    WHERE op = 'delete' AND target_table IN ('plain_companies', 'board_companies')
      AND row_id IS NOT NULL
)
SELECT row_id AS company_id, has_price, has_industries, has_price OR has_industries AS blocked,
       row_id IN (SELECT owner_id FROM portfolios) AS has_portfolio,
       (SELECT count(*) FROM lots WHERE lots.company_id = doomed.row_id) AS lots_held_in
FROM doomed
