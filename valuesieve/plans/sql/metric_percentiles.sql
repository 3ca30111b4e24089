-- The share of symbols below each symbol's latest complete year in each metric.
-- uses: stored_years
SELECT
    symbol, period_end,
    (rank() OVER (ORDER BY market_cap) - 1) / count(*) OVER () AS market_cap_pct,
    (rank() OVER (ORDER BY pb) - 1) / count(*) OVER () AS pb_pct,
    (rank() OVER (ORDER BY dividend_yield) - 1) / count(*) OVER () AS dividend_yield_pct,
    (rank() OVER (ORDER BY pe) - 1) / count(*) OVER () AS pe_pct,
    (rank() OVER (ORDER BY roe) - 1) / count(*) OVER () AS roe_pct,
    (rank() OVER (ORDER BY de) - 1) / count(*) OVER () AS de_pct,
    (rank() OVER (ORDER BY current_ratio) - 1) / count(*) OVER () AS current_ratio_pct,
    (rank() OVER (ORDER BY eps_growth) - 1) / count(*) OVER () AS eps_growth_pct,
    (rank() OVER (ORDER BY peg) - 1) / count(*) OVER () AS peg_pct
FROM (
    SELECT * FROM stored_years
    WHERE list_count([
        market_cap, pb, dividend_yield, pe, roe, de, current_ratio, eps_growth, peg
    ]) = 9
    QUALIFY period_end = max(period_end) OVER (PARTITION BY symbol)
)
