-- The symbols that have files in each landing folder.
SELECT
    folder,
    if(contains(ltrim(file_name, '.'), '.'), regexp_replace(file_name, '\.[^.]*$', ''), file_name)
        AS symbol,
    count(*) AS file_count,
    sum(strlen(body))::BIGINT AS total_bytes,
    max(landed_at) AS last_landed_at
FROM (
    SELECT 'documents' AS folder, * FROM document_files
    UNION ALL
    SELECT 'prices', * FROM price_files
)
GROUP BY ALL
