-- The records of every section, with their keys and date fields as days where these are valid.
-- uses: document_sections
WITH entries AS (
    SELECT * EXCLUDE (section), unnest(map_entries(section::MAP(VARCHAR, JSON))) AS entry
    FROM document_sections
), records AS (
    SELECT * EXCLUDE (entry), entry.key AS record_key, entry.value AS record,
        entry.value ->> 'date' AS date_text
    FROM entries
    WHERE json_type(entry.value) = 'OBJECT'
)
SELECT *,
    CASE
        WHEN regexp_full_match(record_key, '\d{4}-\d{2}-\d{2}') AND record_key >= '0001'
        THEN try_cast(record_key AS DATE)
    END AS key_day,
    CASE
        WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE)
    END AS period_end
FROM records
