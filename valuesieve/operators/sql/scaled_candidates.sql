-- Each symbol's latest passing year with its metrics scaled from 0 to 1.
-- uses: stored_years
WITH candidates AS (
    SELECT * FROM stored_years
    WHERE passes
    QUALIFY period_end = max(period_end) OVER (PARTITION BY symbol)
), scaled AS (
    SELECT *,
        (value - min(value) OVER by_metric)
            / nullif(max(value) OVER by_metric - min(value) OVER by_metric, 0) AS share
    FROM (
        UNPIVOT (
            SELECT
                symbol, market_cap, pb, dividend_yield, pe, roe, de, current_ratio, eps_growth, peg
            FROM candidates
        )
        ON COLUMNS(* EXCLUDE (symbol)) INTO NAME metric VALUE value
    )
    WINDOW by_metric AS (PARTITION BY metric)
)
SELECT symbol, period_end, market_cap, list(coalesce(share, 0) ORDER BY metric) AS vector
FROM candidates
JOIN scaled USING (symbol)
GROUP BY ALL
