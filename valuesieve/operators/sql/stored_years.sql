-- The current stored years with their metrics and flags.
-- uses: stored_metrics = period_metrics(current_periods)
-- uses: flagged_years = year_flags(stored_metrics)
SELECT * FROM flagged_years
