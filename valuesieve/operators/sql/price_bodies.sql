-- Price files, which have no fetch_id, and successful price downloads without their footers, as
-- lines.
WITH bodies AS (
    SELECT file_name[:-5] AS symbol, NULL::BIGINT AS fetch_id, landed_at AS fetched_at, body
    FROM price_files
    WHERE ends_with(file_name, '.csv') AND file_name <> '.csv'
    UNION
    SELECT symbol, fetch_id, fetched_at, body
    FROM price_responses
    WHERE http_status = 200 AND body <> ''
), split AS (
    SELECT *, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM bodies
)
SELECT
    symbol, fetch_id, fetched_at,
    if(fetch_id IS NULL, lines[2:], lines[2:-2]) AS data_lines,
    list_position(string_split(lines[1], ','), 'Date') AS date_at,
    list_position(string_split(lines[1], ','), 'Adjusted_close') AS close_at
FROM split
WHERE date_at > 0 AND close_at > 0
