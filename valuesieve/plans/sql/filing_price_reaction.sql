-- The price change across each quarterly filing.
-- uses: traded_days, stored_metrics = period_metrics(current_periods)
SELECT
    symbol, period_end, filing_date, price_before, price_after,
    price_after / price_before - 1 AS price_change, eps_growth
FROM (
    SELECT *, (
        SELECT arg_max(d.price, price_date) FROM traded_days d
        WHERE d.symbol = m.symbol AND price_date BETWEEN filing_date - 10 AND filing_date - 1
    ) AS price_before, (
        SELECT arg_min(d.price, price_date) FROM traded_days d
        WHERE d.symbol = m.symbol AND price_date BETWEEN filing_date + 1 AND filing_date + 10
    ) AS price_after
    FROM stored_metrics m
    WHERE frequency = 'quarterly' AND filing_date >= period_end
)
