-- The stored periods' prices before and after a refresh from the quotes.
-- uses: current_periods, quoted_days = day_prices(daily_prices)
SELECT
    symbol, frequency, period_end, old_price, coalesce(fresh, old_price) AS price,
    CASE
        WHEN fresh IS NULL THEN 'no_quote' WHEN fresh = old_price THEN 'same' ELSE 'repriced'
    END AS outcome
FROM (
    SELECT
        p.symbol, frequency, period_end, p.price AS old_price,
        CASE WHEN period_end - price_date <= 10 THEN d.price END AS fresh
    FROM current_periods p
    ASOF LEFT JOIN quoted_days d ON p.symbol = d.symbol AND period_end >= price_date
)
