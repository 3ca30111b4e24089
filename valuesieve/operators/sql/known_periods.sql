-- The rows that were current at each of 22 quarter ends. The symbol is prefixed with that date.
SELECT * REPLACE (as_of_date || symbol AS symbol), symbol AS company
FROM (
    SELECT *
    FROM (
        SELECT last_day(DATE '2019-03-01' + to_months(3 * step::INT)) AS as_of_date
        FROM range(22) AS steps(step)
    )
    JOIN stored_periods ON make_timestamp(epoch_us(loaded_at))::DATE <= as_of_date
    QUALIFY row_id = max(row_id) OVER (PARTITION BY as_of_date, symbol, frequency, period_end)
)
