WITH days AS (
    SELECT day, CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS version
    FROM (SELECT trading_day AS day FROM daily_quotes
          UNION SELECT CAST(filed_at AS DATE) FROM valid_filings)
),
prices AS (
    SELECT * FROM (
        SELECT company_id AS row_key, 0 AS version, share_price FROM share_prices
        UNION ALL
        SELECT company_id, version, last_price FROM daily_quotes JOIN days ON day = trading_day
    )
    QUALIFY version = 0 OR share_price IS DISTINCT FROM
        lag(share_price) OVER (PARTITION BY row_key ORDER BY version)
),
lengths AS (
    SELECT row_key, version,
           CAST(sum(added) OVER (PARTITION BY row_key ORDER BY version) AS INTEGER) AS element_count
    FROM (
        SELECT owner_id AS row_key, 0 AS version, len(company_wise_shares) AS added FROM portfolios
        UNION ALL
        SELECT owner_id, version, count(*)
        FROM valid_filings JOIN days ON day = CAST(filed_at AS DATE) GROUP BY ALL
    )
)
SELECT table_name, row_key, version AS first_version, day AS first_day,
       lead(version) OVER (PARTITION BY table_name, row_key ORDER BY version) AS next_version,
       share_price, element_count
FROM (
    SELECT 'share_prices' AS table_name, * FROM prices
    UNION ALL BY NAME
    SELECT 'portfolios' AS table_name, * FROM lengths
) LEFT JOIN days USING (version)
