-- The figures that differ between a landed document and its latest readable download.
-- uses: document_bodies, document_records, record_fields
WITH downloads AS (
    SELECT fetch_id
    FROM document_bodies
    WHERE fetch_id IS NOT NULL AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1
), shared_reports AS (
    SELECT symbol, part, frequency, record_key, downloaded.fetch_id
    FROM document_records landed
    JOIN document_records downloaded USING (symbol, part, frequency, record_key)
    WHERE landed.fetch_id IS NULL AND downloaded.fetch_id IN (SELECT fetch_id FROM downloads)
)
SELECT
    symbol, part AS statement_type, frequency, record_key AS report_key, field AS line_item,
    r.fetch_id,
    max(amount) FILTER (f.fetch_id IS NULL) AS old_amount,
    max(amount) FILTER (f.fetch_id = r.fetch_id) AS new_amount
FROM shared_reports r
JOIN record_fields f USING (symbol, part, frequency, record_key)
WHERE is_line_item
GROUP BY ALL
HAVING old_amount IS DISTINCT FROM new_amount
