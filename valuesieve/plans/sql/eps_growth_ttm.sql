-- Trailing-twelve-month EPS of the current quarters, its growth and the P/E on it.
-- uses: current_periods
WITH quarters AS (
    SELECT *, date_diff('month', lag(period_end) OVER in_time, period_end) = 3 AS follows
    FROM current_periods
    WHERE frequency = 'quarterly'
    WINDOW in_time AS (PARTITION BY symbol ORDER BY period_end)
), summed AS (
    SELECT *,
        CASE
            WHEN count(*) FILTER (follows) OVER (in_time ROWS 2 PRECEDING) = 3
                AND count(eps) OVER (in_time ROWS 3 PRECEDING) = 4
            THEN round(sum(eps) OVER (in_time ROWS 3 PRECEDING), 6)
        END AS ttm_eps,
        count(*) FILTER (follows) OVER (in_time ROWS 6 PRECEDING) = 7 AS two_whole_years
    FROM quarters
    WINDOW in_time AS (PARTITION BY symbol ORDER BY period_end)
)
SELECT
    symbol, period_end, ttm_eps,
    CASE WHEN two_whole_years THEN lag(ttm_eps, 4) OVER in_time END AS prior_ttm_eps,
    ttm_eps / nullif(prior_ttm_eps, 0) - 1 AS ttm_growth,
    CASE WHEN ttm_eps = 0 THEN 0 ELSE price / ttm_eps END AS ttm_pe
FROM summed
WINDOW in_time AS (PARTITION BY symbol ORDER BY period_end)
