-- The symbols that each valid saved screen matches.
-- uses: year_criteria, latest_years
WITH wanted AS (
    SELECT screen_id, match_mode, len(criteria) AS size, unnest(criteria, recursive := true)
    FROM saved_screens
    WHERE match_mode IN ('all', 'any')
), valid AS (
    SELECT * FROM wanted
    QUALIFY size = count(*) FILTER (
        isfinite(threshold) AND comparison IN ('<', '<=', '>', '>=') AND metric IN (
            'market_cap', 'pb', 'dividend_yield', 'pe', 'roe', 'de', 'current_ratio',
            'eps_growth', 'peg'
        )
    ) OVER (PARTITION BY screen_id)
)
SELECT screen_id, symbol, period_end, count(*)::INT AS criteria_met
FROM valid v
JOIN year_criteria USING (metric)
SEMI JOIN latest_years USING (symbol, period_end)
WHERE CASE comparison
    WHEN '<' THEN value < v.threshold WHEN '<=' THEN value <= v.threshold
    WHEN '>' THEN value > v.threshold ELSE value >= v.threshold
END
GROUP BY screen_id, symbol, period_end, match_mode, size
HAVING match_mode = 'any' OR count(*) = size
