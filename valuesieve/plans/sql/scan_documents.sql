-- Whether each landed document is usable, and how much it holds.
-- uses: document_verdicts
SELECT symbol, verdict, year_end_month, report_count, earnings_count
FROM document_verdicts
WHERE fetch_id IS NULL
