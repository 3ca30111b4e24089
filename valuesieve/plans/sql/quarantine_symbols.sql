-- The common stocks and landed symbols that cannot be built.
-- uses: scan_documents, load_ticker_universe
SELECT
    symbol,
    CASE
        WHEN verdict IS NULL THEN 'missing_document'
        WHEN verdict IN ('missing_document', 'malformed_json') THEN verdict
        WHEN symbol NOT IN (SELECT symbol FROM daily_prices) THEN 'missing_prices'
        ELSE verdict
    END AS reason,
    listings IS NOT NULL AS is_common_stock
FROM scan_documents
FULL JOIN load_ticker_universe USING (symbol)
WHERE reason <> 'ok'
