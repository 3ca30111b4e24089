-- Market cap and ratios of the current periods.
-- uses: stored_metrics = period_metrics(current_periods)
SELECT
    symbol, frequency, period_end, market_cap, roe, pe, dividends, dividend_yield, de,
    current_ratio, bvps, pb
FROM stored_metrics
