-- The symbols whose last call failed, with the failures since their last success.
-- uses: distinct_calls
WITH calls AS (
    SELECT *,
        row_number() OVER newest_first AS age,
        NOT bool_or(succeeded) OVER newest_first AS still_failing
    FROM distinct_calls
    WINDOW newest_first AS (PARTITION BY dataset, symbol ORDER BY fetched_at DESC, fetch_id DESC)
)
SELECT
    dataset, symbol,
    count(*) FILTER (still_failing) AS failed_calls,
    min(fetched_at) FILTER (still_failing) AS failing_since,
    max(http_status) FILTER (age = 1) AS last_http_status,
    max(fetched_at) FILTER (succeeded) AS last_success_at
FROM calls
GROUP BY dataset, symbol
HAVING failed_calls > 0
