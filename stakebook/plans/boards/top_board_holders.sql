WITH leaders AS (
    SELECT company_id, person_id FROM seats JOIN long_lots USING (company_id)
    WHERE owner_id = person_id
    QUALIFY shares = max(shares) OVER (PARTITION BY company_id)
)
SELECT company_name AS company, entity_name AS top_board_member
FROM leaders JOIN board_companies USING (company_id) JOIN stored_rows ON row_id = person_id
WHERE target_table IN ('persons', 'plain_companies', 'board_companies')
ORDER BY company, top_board_member
