-- Each symbol's runs of passing years.
-- uses: stored_years
WITH passing AS (SELECT DISTINCT symbol, fiscal_year FROM stored_years WHERE passes)
SELECT
    symbol, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
    count(*)::INT AS year_count, max(fiscal_year) = final_year AS ongoing
FROM (
    SELECT *, fiscal_year - row_number() OVER (PARTITION BY symbol ORDER BY fiscal_year) AS run
    FROM passing
)
JOIN (SELECT symbol, max(fiscal_year) AS final_year FROM stored_years GROUP BY ALL) USING (symbol)
GROUP BY symbol, run, final_year
