-- The quarters that pass the textbook screen on trailing earnings.
-- uses: documented_ratios, eps_growth_ttm, stored_metrics = period_metrics(current_periods)
SELECT * FROM (
    SELECT
        symbol, period_end, market_cap, pb, yield_per_share, ttm_pe,
        CASE
            WHEN count(net_income) OVER four = 4 THEN sum(net_income) OVER four / nullif(equity, 0)
        END AS ttm_roe,
        de_long_term, current_ratio, ttm_growth, ttm_pe / (ttm_growth * 100) AS ttm_peg
    FROM stored_metrics
    JOIN documented_ratios USING (symbol, frequency, period_end)
    JOIN eps_growth_ttm USING (symbol, period_end)
    WHERE frequency = 'quarterly'
    WINDOW four AS (PARTITION BY symbol ORDER BY period_end ROWS 3 PRECEDING)
)
WHERE market_cap > 50000000 AND pb < 2 AND yield_per_share > 0 AND ttm_pe < 20 AND ttm_roe > 0.05
    AND de_long_term < 1 AND current_ratio > 1.5 AND ttm_growth > 0 AND ttm_peg < 2
