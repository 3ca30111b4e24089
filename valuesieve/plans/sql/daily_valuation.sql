-- Each trading day valued on the latest year filed by then.
-- uses: traded_days, stored_metrics = period_metrics(current_periods)
SELECT
    d.symbol, price_date, period_end, d.price,
    d.price * shares AS market_cap,
    if(eps = 0, 0, d.price / eps) AS pe,
    if(bvps = 0, 0, d.price / bvps) AS pb,
    dividends_paid / d.price AS dividend_yield
FROM traded_days d
JOIN stored_metrics m ON m.symbol = d.symbol AND filing_date BETWEEN period_end AND price_date
WHERE frequency = 'yearly'
QUALIFY period_end = max(period_end) OVER (PARTITION BY d.symbol, price_date)
