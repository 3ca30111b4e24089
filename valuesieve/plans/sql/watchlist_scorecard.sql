-- How the symbols of each watchlist fare on the screen.
-- uses: latest_years
SELECT
    watchlist_id, count(symbol) AS symbol_count, count(period_end) AS covered_count,
    count(*) FILTER (passes) AS passing_count, avg(criteria_met) AS mean_criteria_met,
    first(symbol ORDER BY criteria_met DESC, symbol) FILTER (period_end IS NOT NULL) AS best_symbol
FROM (SELECT DISTINCT watchlist_id, symbol FROM watchlists)
LEFT JOIN latest_years USING (symbol)
GROUP BY watchlist_id
