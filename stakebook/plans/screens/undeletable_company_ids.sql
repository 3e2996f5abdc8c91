SELECT company_id FROM company_industries UNION SELECT company_id FROM share_prices
