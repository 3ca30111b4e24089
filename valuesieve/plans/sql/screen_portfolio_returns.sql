-- Each month's mean return of the stocks that passed at the end of the month before, and of all.
-- uses: screened_days, traded_days
WITH closes AS (
    SELECT *, date_trunc('month', price_date)::DATE AS month
    FROM screened_days
    QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol, month)
), positions AS (
    SELECT
        (bought.month + INTERVAL 1 MONTH)::DATE AS month_start, bought.passing,
        sold.month AS sold_in, coalesce(sold.price / bought.price - 1, 0) AS gain
    FROM closes bought
    ASOF LEFT JOIN closes sold ON sold.symbol = bought.symbol AND bought.month < sold.month
)
SELECT
    month_start,
    count(*) FILTER (passing) AS holdings,
    count(*) FILTER (passing AND sold_in > month_start) AS halted,
    count(*) FILTER (passing AND sold_in IS NULL) AS delisted,
    avg(gain) FILTER (passing) AS screen_return,
    count(*) AS market_stocks,
    avg(gain) AS market_return
FROM positions
WHERE month_start <= (SELECT max(price_date) FROM traded_days)
GROUP BY month_start
