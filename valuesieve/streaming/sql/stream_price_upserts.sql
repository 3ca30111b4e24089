-- For each symbol and day the highest close of the latest response that has one.
-- uses: parse_price_responses
SELECT symbol, price_date, adjusted_close AS price, fetch_id, fetched_at
FROM parse_price_responses
WHERE adjusted_close IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, price_date ORDER BY fetched_at DESC, fetch_id DESC, adjusted_close DESC
) = 1
