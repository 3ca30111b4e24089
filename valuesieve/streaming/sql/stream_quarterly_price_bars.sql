-- Opening, highest, lowest and closing day price per symbol and quarter.
-- uses: traded_days
SELECT
    symbol, date_trunc('quarter', price_date)::DATE AS quarter_start, count(*) AS priced_days,
    arg_min(price, price_date) AS open_price, max(price) AS high_price,
    min(price) AS low_price, arg_max(price, price_date) AS close_price
FROM traded_days
GROUP BY ALL
