-- A symbol's successful document and price calls that lie at most an hour apart.
-- uses: distinct_calls
SELECT
    d.fetch_id AS document_fetch_id, p.fetch_id AS price_fetch_id, symbol,
    greatest(d.fetched_at, p.fetched_at) AS ready_at
FROM distinct_calls d
JOIN distinct_calls p USING (symbol)
WHERE d.dataset = 'documents' AND p.dataset = 'prices' AND d.succeeded AND p.succeeded
    AND abs(epoch_us(d.fetched_at) - epoch_us(p.fetched_at)) <= 3600000000
