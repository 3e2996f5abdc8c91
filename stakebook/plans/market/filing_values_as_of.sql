WITH standing AS (
    SELECT * FROM valid_quotes
    QUALIFY update_id = max(update_id) OVER (PARTITION BY company_id, quoted_at)
)
SELECT filing_id, f.company_id, shares, update_id,
       coalesce(q.share_price, s.share_price) AS share_price,
       shares * CAST(coalesce(q.share_price, s.share_price) AS DOUBLE) AS market_value
FROM valid_filings f
ASOF LEFT JOIN standing q ON q.company_id = f.company_id AND filed_at >= quoted_at
LEFT JOIN share_prices s ON s.company_id = f.company_id
