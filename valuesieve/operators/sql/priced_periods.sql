-- The joined periods of landed symbols that have quotes, with the price at period end.
-- uses: join_statements, quoted_days = day_prices(daily_prices)
SELECT p.*, CASE WHEN p.period_end - d.price_date <= 10 THEN d.price END AS price
FROM join_statements p
ASOF LEFT JOIN quoted_days d ON p.symbol = d.symbol AND p.period_end >= d.price_date
WHERE p.symbol IN (SELECT symbol FROM daily_prices)
