-- How each share traded during each current period.
-- uses: current_periods, traded_days
SELECT
    p.symbol, frequency, period_end, count(d.price) AS priced_days,
    min(d.price) AS low_price, max(d.price) AS high_price, avg(d.price) AS mean_price,
    arg_min(d.price, price_date) AS first_price, arg_max(d.price, price_date) AS last_price
FROM current_periods p
LEFT JOIN traded_days d ON d.symbol = p.symbol
    AND price_date BETWEEN period_end - if(frequency = 'yearly', 364, 90) AND period_end
GROUP BY ALL
