-- What has become of every symbol with a file, once all files have arrived.
-- uses: scan_documents, price_bodies, exported_years = year_flags(export_fundamentals_csv)
SELECT
    symbol,
    CASE
        WHEN verdict IS NULL THEN 'awaits_document'
        WHEN verdict <> 'ok' THEN verdict
        WHEN file_name IS NULL THEN 'awaits_prices'
        WHEN symbol NOT IN (SELECT symbol FROM price_bodies WHERE fetch_id IS NULL)
            THEN 'bad_price_file'
        ELSE 'built'
    END AS outcome,
    coalesce(period_rows, 0) AS period_rows, coalesce(priced_rows, 0) AS priced_rows,
    period_end, criteria_met
FROM scan_documents
FULL JOIN (
    SELECT file_name[:-5] AS symbol, file_name
    FROM price_files
    WHERE ends_with(file_name, '.csv') AND file_name <> '.csv'
) USING (symbol)
LEFT JOIN (
    SELECT symbol, count(*) AS period_rows, count(price) AS priced_rows
    FROM export_fundamentals_csv
    GROUP BY symbol
) USING (symbol)
LEFT JOIN (
    SELECT symbol, max(period_end) AS period_end, arg_max(criteria_met, period_end) AS criteria_met
    FROM exported_years
    GROUP BY symbol
) USING (symbol)
