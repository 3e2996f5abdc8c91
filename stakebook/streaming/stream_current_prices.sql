SELECT company_id, share_price, quoted_at, update_id FROM latest_quotes
