SELECT DISTINCT * FROM lot_filings WHERE shares >= 10000
