-- The dated lines of all price files and downloads.
-- uses: price_bodies
WITH lines AS (
    SELECT * EXCLUDE (data_lines), string_split(unnest(data_lines), ',') AS cells FROM price_bodies
), texts AS (
    SELECT *, cells[date_at] AS day_text, cells[close_at] AS close_text FROM lines
)
SELECT
    fetch_id, symbol, fetched_at,
    CASE
        WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') AND day_text >= '0001'
        THEN try_cast(day_text AS DATE)
    END AS price_date,
    CASE
        WHEN regexp_full_match(close_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(close_text AS DOUBLE))
        THEN try_cast(close_text AS DOUBLE)
    END AS adjusted_close
FROM texts
WHERE price_date IS NOT NULL
