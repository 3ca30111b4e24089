-- Each company's quarter ends through 2024 and its annual report dates.
-- uses: calendar_symbols, document_records
SELECT
    symbol, year::INT AS fiscal_year, 'Q' || quarter AS period_label,
    last_day(make_date(year, year_end_month, 1) - to_months((12 - 3 * quarter)::INT)) AS period_end
FROM calendar_symbols, range(first_year, 2025) AS years(year), range(1, 5) AS quarters(quarter)
UNION ALL
SELECT symbol, year(key_day)::INT, 'Yearly', min(key_day)
FROM document_records
SEMI JOIN calendar_symbols USING (symbol)
WHERE fetch_id IS NULL AND part = 'Balance_Sheet' AND frequency = 'yearly' AND key_day IS NOT NULL
GROUP BY symbol, year(key_day)
