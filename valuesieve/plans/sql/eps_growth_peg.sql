-- EPS growth and PEG of the current periods.
-- uses: stored_metrics = period_metrics(current_periods)
SELECT symbol, frequency, period_end, eps, padded_eps, base_eps, eps_growth, pe, peg
FROM stored_metrics
