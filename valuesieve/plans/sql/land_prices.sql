-- The lines of each symbol's latest usable price download.
-- uses: parse_price_responses
SELECT symbol, price_date, adjusted_close
FROM parse_price_responses
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1
