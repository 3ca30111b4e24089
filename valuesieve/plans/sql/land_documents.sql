-- Size and digest of each symbol's newest successful download, or else of its landed file.
-- uses: document_bodies
SELECT symbol, fetch_id, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM document_bodies
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY fetch_id IS NULL, fetched_at DESC, fetch_id DESC
) = 1
