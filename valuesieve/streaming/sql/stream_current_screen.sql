-- The symbols whose latest year passes once every period has arrived.
-- uses: latest_years
SELECT
    symbol, period_end, row_id, market_cap, pb, dividend_yield, pe, roe, de, current_ratio,
    eps_growth, peg
FROM latest_years
WHERE passes
