-- Every landed file, as the first manifests of the two folders enter it.
SELECT
    folder, file_name, date_trunc('second', landed_at) AS landed_at, strlen(body) AS size,
    'added' AS change
FROM (
    SELECT 'documents' AS folder, * FROM document_files
    UNION ALL
    SELECT 'prices', * FROM price_files
)
