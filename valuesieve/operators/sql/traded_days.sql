-- The day prices above 0.
-- uses: quoted_days = day_prices(daily_prices)
SELECT symbol, price_date, price FROM quoted_days WHERE price > 0
