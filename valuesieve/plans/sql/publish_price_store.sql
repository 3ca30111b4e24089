-- The day prices with their calendar quarters.
-- uses: quoted_days = day_prices(daily_prices)
SELECT
    symbol, price_date, year(price_date)::INT AS price_year,
    quarter(price_date)::INT AS price_quarter, price, quote_rows
FROM quoted_days
