-- The built years of common stocks that meet all nine value criteria.
-- uses: load_ticker_universe, built_years = year_flags(build_fundamentals)
SELECT
    symbol, period_end, fiscal_year, market_cap, pb, dividend_yield, pe, roe, de, current_ratio,
    eps_growth, peg
FROM built_years
WHERE passes AND symbol IN (SELECT symbol FROM load_ticker_universe)
