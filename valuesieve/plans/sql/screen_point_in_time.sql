-- Who passed the screen at each of 22 quarter ends, on the rows that had been appended by then.
-- uses: known_metrics = period_metrics(known_periods), known_years = year_flags(known_metrics)
SELECT
    as_of_date, company AS symbol, period_end, row_id, market_cap, pb, dividend_yield, pe, roe, de,
    current_ratio, eps_growth, peg
FROM (FROM known_years QUALIFY period_end = max(period_end) OVER (PARTITION BY symbol))
WHERE passes
