-- The latest years that fail exactly one criterion.
-- uses: year_criteria, latest_years
SELECT symbol, period_end, metric, value AS metric_value, threshold
FROM year_criteria
SEMI JOIN latest_years USING (symbol, period_end)
WHERE criteria_met = 8 AND NOT is_met
