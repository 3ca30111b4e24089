-- The joined periods of landed symbols that have a price file, priced from that file.
-- uses: join_statements, price_bodies, saved_days = day_prices(scan_price_files)
SELECT p.*, CASE WHEN p.period_end - d.price_date <= 10 THEN d.price END AS price
FROM join_statements p
ASOF LEFT JOIN saved_days d ON p.symbol = d.symbol AND p.period_end >= d.price_date
WHERE p.symbol IN (SELECT symbol FROM price_bodies WHERE fetch_id IS NULL)
