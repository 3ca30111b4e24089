-- The dated lines of the successful price downloads.
-- uses: price_lines
SELECT * FROM price_lines WHERE fetch_id IS NOT NULL
