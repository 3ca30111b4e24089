-- The landed symbols that have a fiscal calendar, with its month and first year.
-- uses: calendar_documents
SELECT symbol, year_end_month, first_year FROM calendar_documents WHERE fetch_id IS NULL
