SELECT company_id, unnest(industry_names) AS industry FROM company_industries
