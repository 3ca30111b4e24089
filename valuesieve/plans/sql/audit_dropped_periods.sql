-- The reported periods that the join loses.
-- uses: matched_periods
SELECT symbol, frequency, period_end, reason
FROM matched_periods
WHERE fetch_id IS NULL AND reason IS NOT NULL
