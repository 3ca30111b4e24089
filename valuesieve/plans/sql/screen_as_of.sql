-- Who passed the strict screen at each of 22 quarter ends.
-- uses: stored_years
WITH dates AS (
    SELECT last_day(DATE '2019-03-01' + to_months(3 * step::INT)) AS as_of_date
    FROM range(22) AS steps(step)
), standing AS (
    SELECT * FROM dates
    JOIN stored_years ON period_end <= as_of_date
    QUALIFY period_end = max(period_end) OVER (PARTITION BY as_of_date, symbol)
)
SELECT
    as_of_date, symbol, period_end, market_cap, pb, dividend_yield, pe, roe, de, current_ratio,
    eps_growth, peg
FROM standing
WHERE passes AND least(pb, pe, de, peg) > 0
