-- The textbook ratios of the current periods.
-- uses: eps_growth_ttm, stored_metrics = period_metrics(current_periods)
SELECT
    m.symbol, frequency, m.period_end,
    if(equity = 0, 0, net_income / equity) AS roe_total_equity,
    if(equity = 0, 0, (long_term_debt + current_long_term_debt) / equity) AS de_long_term,
    if(price = 0, 0, dividends / price) AS yield_per_share,
    eps_growth * 100 AS eps_growth_percent,
    if(ttm_growth = 0, 0, pe / (ttm_growth * 100)) AS peg_ttm
FROM stored_metrics m
LEFT JOIN eps_growth_ttm t ON t.symbol = m.symbol AND t.period_end = m.period_end
    AND frequency = 'quarterly'
