-- Whether each document or download is usable, and how much it holds.
-- uses: document_bodies, document_records, month_names
SELECT
    doc_id, symbol, fetch_id, fetched_at,
    CASE
        WHEN body = '' THEN 'missing_document'
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN coalesce(sections, 0) < 8 THEN 'missing_section'
        WHEN month IS NULL THEN 'bad_fiscal_year_end'
        ELSE 'ok'
    END AS verdict,
    month AS year_end_month,
    coalesce(reports, 0) AS report_count,
    coalesce(earnings, 0) AS earnings_count
FROM document_bodies
LEFT JOIN month_names ON name = (doc ->> '$.General.FiscalYearEnd')
LEFT JOIN (
    SELECT
        doc_id,
        count(DISTINCT (part, frequency)) AS sections,
        count(*) FILTER (part <> 'Earnings') AS reports,
        count(*) FILTER (part = 'Earnings') AS earnings
    FROM document_records
    GROUP BY doc_id
) USING (doc_id)
