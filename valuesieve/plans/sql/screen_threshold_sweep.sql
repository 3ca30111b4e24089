-- The passing years and symbols at each of 320 combinations of limits.
-- uses: stored_years
SELECT
    pe_limit, pb_limit, roe_limit,
    count(symbol) AS period_count, count(DISTINCT symbol) AS symbol_count
FROM (
    SELECT
        (a * 5)::DECIMAL(4, 2) AS pe_limit, (b * 0.5)::DECIMAL(4, 2) AS pb_limit,
        (c * 0.05)::DECIMAL(4, 2) AS roe_limit
    FROM range(1, 9) AS pes(a), range(1, 9) AS pbs(b), range(5) AS roes(c)
)
LEFT JOIN (
    SELECT * FROM stored_years
    WHERE market_cap_ok AND dividend_yield_ok AND de_ok AND current_ratio_ok AND eps_growth_ok
        AND peg_ok
) ON pe < pe_limit AND pb < pb_limit AND roe > roe_limit
GROUP BY ALL
