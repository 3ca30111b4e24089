-- Each run of equal appends of a period, with the time for which it was in force.
WITH marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER period AS starts
    FROM (
        SELECT *, struct_pack(*COLUMNS(* EXCLUDE (row_id, loaded_at))) AS content
        FROM stored_periods
    )
    WINDOW period AS (PARTITION BY symbol, frequency, period_end ORDER BY row_id)
), numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER period)::INT AS version_no
    FROM marked
    WINDOW period AS (PARTITION BY symbol, frequency, period_end ORDER BY row_id)
), versions AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, frequency, period_end, version_no) AS copies
    FROM numbered
    QUALIFY starts
)
SELECT
    symbol, frequency, period_end, version_no, row_id, loaded_at AS valid_from,
    lead(loaded_at) OVER (PARTITION BY symbol, frequency, period_end ORDER BY row_id) AS valid_to,
    copies, price, eps, net_income
FROM versions
