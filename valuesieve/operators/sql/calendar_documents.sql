-- The documents and downloads that give a fiscal calendar, with its month and first year.
-- uses: document_bodies, document_sections, document_records, month_names
SELECT doc_id, symbol, fetch_id, fetched_at, month AS year_end_month, first_year
FROM document_bodies
JOIN month_names ON lower(name) = lower(doc ->> '$.General.FiscalYearEnd')
JOIN (
    SELECT doc_id FROM document_sections WHERE part <> 'Earnings' GROUP BY ALL HAVING count(*) = 6
) USING (doc_id)
JOIN (
    SELECT doc_id, year(min(key_day) FILTER (frequency = 'quarterly')) AS first_year
    FROM document_records
    WHERE part = 'Balance_Sheet' AND key_day IS NOT NULL
    GROUP BY doc_id
    HAVING count(DISTINCT frequency) = 2
) USING (doc_id)
