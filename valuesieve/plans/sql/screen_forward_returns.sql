-- One-year gains after filing, by filing year and screen result.
-- uses: traded_days, stored_years
SELECT
    year(filing_date)::INT AS filing_year, passes, count(*) AS period_count,
    count(factor) AS measured_count, count(*) FILTER (factor > 1) AS gainer_count,
    avg(factor) AS mean_factor, median(factor) AS median_factor
FROM (
    SELECT *, (
        SELECT arg_max(d.price, price_date) FROM traded_days d
        WHERE d.symbol = m.symbol AND price_date BETWEEN filing_date + 355 AND filing_date + 365
    ) / (
        SELECT arg_min(d.price, price_date) FROM traded_days d
        WHERE d.symbol = m.symbol AND price_date BETWEEN filing_date + 1 AND filing_date + 10
    ) AS factor
    FROM stored_years m
    WHERE filing_date >= period_end
)
GROUP BY ALL
