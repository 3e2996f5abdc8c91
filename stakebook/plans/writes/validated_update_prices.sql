SELECT row_id AS company_id, share_price, statement_id
FROM rows_after_updates
WHERE target_table = 'share_prices'
