-- Each company's streaks of paying and raising its dividend, and its last cut.
-- uses: stored_years
WITH payments AS (
    SELECT symbol, fiscal_year, CASE WHEN shares > 0 THEN abs(dividends_paid) / shares END AS paid
    FROM stored_years
    QUALIFY period_end = max(period_end) OVER (PARTITION BY symbol, fiscal_year)
), every_year AS (
    SELECT symbol, unnest(range(min(fiscal_year) - 1, max(fiscal_year) + 1))::INT AS fiscal_year
    FROM payments
    GROUP BY symbol
), steps AS (
    SELECT *, payments.symbol IS NOT NULL AS reported,
        lag(paid) OVER (PARTITION BY symbol ORDER BY fiscal_year) AS prior
    FROM every_year
    LEFT JOIN payments USING (symbol, fiscal_year)
)
SELECT
    symbol,
    max(fiscal_year) AS last_year,
    arg_max_null(paid, fiscal_year) AS dividend_per_share,
    count(*) FILTER (reported) AS years_reported,
    count(*) FILTER (paid > 0) AS years_paid,
    (last_year - max(fiscal_year) FILTER (paid > 0 IS NOT TRUE))::BIGINT AS paying_streak,
    (last_year - max(fiscal_year) FILTER (paid > prior * 1.01 IS NOT TRUE))::BIGINT
        AS raising_streak,
    max(fiscal_year) FILTER (paid < prior * 0.99) AS last_cut_year
FROM steps
GROUP BY symbol
