-- Each symbol's latest stored year.
-- uses: stored_years
SELECT * FROM stored_years QUALIFY period_end = max(period_end) OVER (PARTITION BY symbol)
