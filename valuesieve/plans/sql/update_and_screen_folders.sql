-- The passing years of common stocks, once the symbols that the store lacked are built from files.
-- uses: stored_years, exported_years = year_flags(export_fundamentals_csv)
SELECT
    symbol, period_end, origin, period_end = max(period_end) OVER (PARTITION BY symbol) AS is_latest,
    market_cap, pb, dividend_yield, pe, roe, de, current_ratio, eps_growth, peg
FROM (
    SELECT *, 'stored' AS origin FROM stored_years
    UNION ALL BY NAME
    SELECT *, 'built' AS origin FROM exported_years ANTI JOIN stored_periods USING (symbol)
)
WHERE symbol IN (SELECT code FROM tickers WHERE security_type = 'Common Stock')
QUALIFY passes
