-- The highest finite close per symbol and date of the relation $input.
SELECT
    symbol, price_date, max(adjusted_close) FILTER (isfinite(adjusted_close)) AS price,
    count(*) AS quote_rows
FROM $input
WHERE price_date IS NOT NULL
GROUP BY symbol, price_date
