-- Every field of every record, as text and as a number.
-- uses: document_records
WITH entries AS (
    SELECT * EXCLUDE (record), unnest(map_entries(record::MAP(VARCHAR, JSON))) AS entry
    FROM document_records
), fields AS (
    SELECT * EXCLUDE (entry), entry.key AS field, entry.value ->> '$' AS item_text FROM entries
)
SELECT *,
    part <> 'Earnings' AND field NOT IN ('date', 'filing_date', 'currency_symbol') AS is_line_item,
    CASE
        WHEN regexp_full_match(item_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(item_text AS DOUBLE))
        THEN try_cast(item_text AS DOUBLE)
    END AS amount
FROM fields
