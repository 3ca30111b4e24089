-- The holes of 12 or more days in each price history, and the periods in them.
-- uses: current_periods, quoted_days = day_prices(daily_prices)
WITH gaps AS (
    SELECT
        symbol, price_date AS last_quote_date,
        lead(price_date) OVER (PARTITION BY symbol ORDER BY price_date) AS next_quote_date
    FROM quoted_days
    QUALIFY next_quote_date - last_quote_date >= 12
)
SELECT
    g.*, (next_quote_date - last_quote_date - 11)::INT AS uncovered_days,
    count(period_end) AS periods_hit
FROM gaps g
LEFT JOIN current_periods p ON p.symbol = g.symbol
    AND period_end > last_quote_date + 10 AND period_end < next_quote_date
GROUP BY ALL
