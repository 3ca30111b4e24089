-- The stored row with the highest row_id of each period.
SELECT *
FROM stored_periods
QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, frequency, period_end)
