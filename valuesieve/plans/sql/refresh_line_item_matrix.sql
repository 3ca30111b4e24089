-- The matrix of each symbol's latest usable download, or else of its document, with no last year.
-- uses: calendar_documents, document_records, record_fields
WITH chosen AS (
    SELECT * FROM calendar_documents
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol ORDER BY fetch_id IS NULL, fetched_at DESC, fetch_id DESC
    )
), calendar AS (
    SELECT
        doc_id, year::INT AS fiscal_year, 'Q' || quarter AS period_label,
        last_day(make_date(year, year_end_month, 1) - to_months((12 - 3 * quarter)::INT)) AS key_day
    FROM chosen, range(first_year, 2100) AS years(year), range(1, 5) AS quarters(quarter)
    UNION ALL
    SELECT doc_id, year(key_day)::INT, 'Yearly', min(key_day)
    FROM document_records
    SEMI JOIN chosen USING (doc_id)
    WHERE part = 'Balance_Sheet' AND frequency = 'yearly' AND key_day IS NOT NULL
    GROUP BY doc_id, year(key_day)
)
SELECT
    symbol, fiscal_year, field AS line_item,
    max(item_text) FILTER (period_label = 'Q1') AS q1,
    max(item_text) FILTER (period_label = 'Q2') AS q2,
    max(item_text) FILTER (period_label = 'Q3') AS q3,
    max(item_text) FILTER (period_label = 'Q4') AS q4,
    max(item_text) FILTER (period_label = 'Yearly') AS yearly,
    part AS statement_type, fetch_id
FROM record_fields
JOIN calendar USING (doc_id, key_day)
WHERE is_line_item AND (period_label = 'Yearly') = (frequency = 'yearly')
GROUP BY ALL
