-- Each symbol valued at its newest day price on its latest year.
-- uses: traded_days, latest_years
SELECT
    symbol, price_date, d.price, period_end,
    d.price * shares AS market_cap,
    if(eps = 0, 0, d.price / eps) AS pe,
    if(bvps = 0, 0, d.price / bvps) AS pb
FROM (FROM traded_days QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol)) d
LEFT JOIN latest_years USING (symbol)
