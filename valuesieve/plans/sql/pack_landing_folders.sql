-- Every landed file with its digest and the number of listings of its symbol.
WITH files AS (
    SELECT 'documents' AS folder, if(ends_with(file_name, '.json'), file_name[:-6], '') AS stem, *
    FROM document_files
    UNION ALL
    SELECT 'prices', if(ends_with(file_name, '.csv'), file_name[:-5], ''), * FROM price_files
)
SELECT
    folder, file_name, nullif(stem, '') AS symbol, date_trunc('second', landed_at) AS landed_at,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256,
    (SELECT count(*) FROM tickers WHERE code = nullif(stem, '')) AS listings
FROM files
