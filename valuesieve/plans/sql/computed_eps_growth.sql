-- EPS from net income and shares, and its growth.
-- uses: current_periods
SELECT
    symbol, frequency, period_end, eps AS reported_eps, computed_eps,
    lag(computed_eps, if(frequency = 'yearly', 1, 4)) OVER (
        PARTITION BY symbol, frequency ORDER BY period_end
    ) AS base_eps,
    if(base_eps = 0, 0, computed_eps / base_eps - 1) AS growth
FROM (
    SELECT *, common_stock_shares_outstanding AS shares,
        CASE WHEN shares = 0 THEN 0 ELSE net_income / shares END AS computed_eps
    FROM current_periods
)
