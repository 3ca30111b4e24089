-- One row per current year and value criterion.
-- uses: stored_years
SELECT
    symbol, period_end, fiscal_year, flags, criteria_met,
    unnest(range(1, 10))::INT AS step_no,
    unnest([
        'market_cap', 'pb', 'dividend_yield', 'pe', 'roe', 'de', 'current_ratio', 'eps_growth',
        'peg'
    ]) AS metric,
    unnest([market_cap, pb, dividend_yield, pe, roe, de, current_ratio, eps_growth, peg]) AS value,
    unnest([50000000, 2, 0, 20, 0.05, 1, 1.5, 0, 2]::DOUBLE[]) AS threshold,
    unnest(flags) AS is_met
FROM stored_years
