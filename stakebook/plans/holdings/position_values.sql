SELECT owner_id, element_no, company_id, shares,
       shares * CAST(share_price AS DOUBLE) AS market_value
FROM long_lots JOIN share_prices USING (company_id)
