-- The calls that common stocks still need, within the budget.
-- uses: load_ticker_universe
SELECT dataset, symbol, row_number() OVER (ORDER BY dataset, symbol) AS call_no
FROM (
    SELECT 'documents' AS dataset, symbol
    FROM load_ticker_universe
    WHERE symbol || '.json' NOT IN (SELECT file_name FROM document_files WHERE body <> '')
        OR symbol = ''
    UNION ALL
    SELECT 'prices', symbol
    FROM load_ticker_universe
    WHERE symbol NOT IN (SELECT symbol FROM daily_prices)
        AND (symbol || '.csv' NOT IN (SELECT file_name FROM price_files WHERE body <> '')
            OR symbol = '')
)
QUALIFY call_no <= 150000
