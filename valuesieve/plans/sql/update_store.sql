-- The store once the landed symbols that it lacked have been appended.
-- uses: current_periods, build_fundamentals
SELECT
    symbol, frequency, period_end, 'stored' AS origin, copies, filing_date, price, eps, net_income,
    total_stockholder_equity
FROM current_periods
JOIN (
    SELECT symbol, frequency, period_end, count(*) AS copies FROM stored_periods GROUP BY ALL
) USING (symbol, frequency, period_end)
UNION ALL
SELECT
    symbol, frequency, period_end, 'built', 1, filing_date, price, eps, net_income,
    total_stockholder_equity
FROM build_fundamentals
WHERE symbol NOT IN (SELECT symbol FROM stored_periods)
