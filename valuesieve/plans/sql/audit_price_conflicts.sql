-- The days with at least two different finite closes.
SELECT
    symbol, price_date, count(*) AS quote_count, count(DISTINCT adjusted_close) AS distinct_prices,
    min(adjusted_close) AS low_price, median(adjusted_close) AS median_price,
    max(adjusted_close) AS high_price
FROM daily_prices
WHERE price_date IS NOT NULL AND isfinite(adjusted_close)
GROUP BY symbol, price_date
HAVING distinct_prices > 1
