-- Counts and median valuations by exchange and year, with subtotals.
-- uses: stored_years
SELECT
    ['exchange_year', 'exchange', 'year', 'total'][1 + grouping(exchange, y.fiscal_year)] AS grain,
    coalesce(exchange, 'ALL') AS exchange_code,
    coalesce(y.fiscal_year, 0) AS fiscal_year,
    count(*) AS period_count,
    count(DISTINCT symbol) AS symbol_count,
    count(*) FILTER (passes) AS passing_count,
    median(pe) FILTER (pe > 0) AS median_pe,
    median(pb) FILTER (pb > 0) AS median_pb
FROM stored_years y
JOIN (
    SELECT code AS symbol, coalesce(min(exchange_code), 'unknown') AS exchange
    FROM tickers
    WHERE security_type = 'Common Stock'
    GROUP BY code
) USING (symbol)
GROUP BY CUBE (exchange, y.fiscal_year)
HAVING count(*) > 0
