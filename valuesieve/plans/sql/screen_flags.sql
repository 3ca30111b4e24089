-- The nine metrics and flags of every current year.
-- uses: stored_years
SELECT
    symbol, period_end, market_cap, pb, dividend_yield, pe, roe, de, current_ratio, eps_growth,
    peg, market_cap_ok, pb_ok, dividend_yield_ok, pe_ok, roe_ok, de_ok, current_ratio_ok,
    eps_growth_ok, peg_ok, criteria_met, passes
FROM stored_years
