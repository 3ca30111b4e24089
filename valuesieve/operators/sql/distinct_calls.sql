-- Each call of both download logs once.
SELECT DISTINCT
    dataset, fetch_id, symbol, fetched_at, http_status,
    coalesce(http_status = 200 AND body <> '', false) AS succeeded
FROM (
    SELECT 'documents' AS dataset, * FROM document_responses
    UNION ALL
    SELECT 'prices', * FROM price_responses
)
