-- The dated lines of the saved price files.
-- uses: price_lines
SELECT symbol, price_date, adjusted_close FROM price_lines WHERE fetch_id IS NULL
