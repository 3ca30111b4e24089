-- Landed documents, which have no fetch_id, and successful downloads. doc is null unless the body
-- is one JSON object.
SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS doc
FROM (
    SELECT
        'file ' || file_name AS doc_id, file_name[:-6] AS symbol, NULL::BIGINT AS fetch_id,
        landed_at AS fetched_at, body
    FROM document_files
    WHERE ends_with(file_name, '.json') AND file_name <> '.json'
    UNION
    SELECT 'call ' || fetch_id, symbol, fetch_id, fetched_at, body
    FROM document_responses
    WHERE http_status = 200 AND body <> ''
)
