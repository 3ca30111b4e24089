-- The current periods with their calendar quarters and the rows that they supersede.
SELECT
    symbol, frequency, period_end,
    year(period_end)::INT AS period_year, quarter(period_end)::INT AS period_quarter,
    row_id, count(*) OVER period - 1 AS superseded, price, eps, net_income
FROM stored_periods
WINDOW period AS (PARTITION BY symbol, frequency, period_end)
QUALIFY row_id = max(row_id) OVER period
