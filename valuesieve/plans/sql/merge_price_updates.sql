-- The day prices after saved and downloaded prices have been upserted.
-- uses: price_lines, quoted_days = day_prices(daily_prices)
WITH updates AS (
    SELECT * FROM price_lines
    WHERE adjusted_close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, price_date
        ORDER BY fetch_id IS NULL, fetched_at DESC, fetch_id DESC, adjusted_close DESC
    ) = 1
)
SELECT
    symbol, price_date, coalesce(adjusted_close, d.price) AS price,
    CASE
        WHEN adjusted_close IS NULL THEN 'stored' WHEN fetch_id IS NULL THEN 'file' ELSE 'response'
    END AS origin,
    CASE
        WHEN quote_rows IS NULL THEN 'inserted'
        WHEN adjusted_close IS NULL OR adjusted_close = d.price THEN 'kept'
        ELSE 'updated'
    END AS outcome
FROM quoted_days d
FULL JOIN updates USING (symbol, price_date)
