-- Each company's beats and misses of quarterly estimates.
-- uses: flatten_earnings
WITH winners AS (
    SELECT * FROM flatten_earnings
    WHERE frequency = 'quarterly' AND period_end IS NOT NULL
    QUALIFY record_key = max(record_key) OVER (PARTITION BY symbol, period_end)
), counted AS (
    SELECT *, eps > eps_estimate AS beat,
        count(*) FILTER (eps <= eps_estimate) OVER (PARTITION BY symbol ORDER BY period_end) AS run
    FROM winners
    WHERE eps IS NOT NULL AND eps_estimate IS NOT NULL
)
SELECT
    symbol,
    count(*) AS quarter_count,
    count(*) FILTER (beat) AS beat_count,
    count(*) FILTER (eps < eps_estimate) AS miss_count,
    max(run_length) AS longest_beat_run,
    median(surprise_percent) AS median_surprise_percent
FROM (SELECT *, count(*) FILTER (beat) OVER (PARTITION BY symbol, run) AS run_length FROM counted)
GROUP BY symbol
