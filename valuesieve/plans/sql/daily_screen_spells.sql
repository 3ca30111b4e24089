-- Each symbol's runs of trading days on the value screen.
-- uses: screened_days
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY symbol ORDER BY price_date)
            - row_number() OVER (PARTITION BY symbol, passing ORDER BY price_date) AS run,
        max(price_date) OVER (PARTITION BY symbol) AS final_date
    FROM screened_days
)
SELECT
    symbol, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS day_count,
    arg_min(price, price_date) AS first_price, arg_max(price, price_date) AS last_price,
    max(price_date) = final_date AS ongoing
FROM runs
WHERE passing
GROUP BY symbol, run, final_date
