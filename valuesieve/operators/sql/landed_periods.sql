-- The joined periods of each symbol's landed document, priced from its landed history. A download
-- replaces the file, which has no fetch_id.
-- uses: land_documents, joined_periods, price_bodies, price_lines
WITH histories AS (
    SELECT symbol, fetch_id
    FROM price_bodies
    WHERE fetch_id IS NULL OR fetch_id IN (SELECT fetch_id FROM price_lines)
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY fetch_id IS NULL, fetched_at DESC, fetch_id DESC
    ) = 1
), days AS (
    SELECT l.symbol, price_date, max(adjusted_close) AS price
    FROM price_lines l
    JOIN histories h ON h.symbol = l.symbol AND h.fetch_id IS NOT DISTINCT FROM l.fetch_id
    GROUP BY ALL
)
SELECT
    p.*, h.fetch_id AS price_fetch_id,
    CASE WHEN p.period_end - d.price_date <= 10 THEN d.price END AS price
FROM joined_periods p
JOIN land_documents l ON l.symbol = p.symbol AND l.fetch_id IS NOT DISTINCT FROM p.fetch_id
JOIN histories h ON h.symbol = p.symbol
ASOF LEFT JOIN days d ON p.symbol = d.symbol AND p.period_end >= d.price_date
