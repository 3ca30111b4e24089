-- One typed row per period that all three statements and the earnings agree on.
-- uses: joined_periods
SELECT * EXCLUDE (fetch_id) FROM joined_periods WHERE fetch_id IS NULL
