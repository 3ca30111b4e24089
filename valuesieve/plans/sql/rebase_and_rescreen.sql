-- The fundamentals at rebased prices, and whether each year passes at the old and the new price.
-- uses: rebased_metrics = period_metrics(rebased_periods)
-- uses: rebased_years = year_flags(rebased_metrics), built_years = year_flags(build_fundamentals)
SELECT
    symbol, frequency, period_end, old.price AS old_price, m.price_date, m.price, m.market_cap,
    m.pb, m.dividend_yield, m.pe, m.roe, m.de, m.current_ratio, m.eps_growth, m.peg,
    CASE WHEN frequency = 'yearly' THEN coalesce(built_years.passes, false) END AS passed_before,
    rebased_years.passes AS passes_after
FROM rebased_metrics m
LEFT JOIN build_fundamentals old USING (symbol, frequency, period_end)
LEFT JOIN built_years USING (symbol, frequency, period_end)
LEFT JOIN rebased_years USING (symbol, frequency, period_end)
