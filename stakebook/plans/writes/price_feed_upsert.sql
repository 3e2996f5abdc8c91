SELECT company_id, coalesce(q.share_price, s.share_price) AS share_price, update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN s.share_price IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM share_prices s FULL JOIN latest_quotes q USING (company_id)
