-- Growth of every annual line item over the year before.
-- uses: document_records, record_fields
WITH counted AS (
    SELECT doc_id, part, frequency, min(key_day) AS key_day
    FROM document_records
    WHERE fetch_id IS NULL AND frequency = 'yearly'
    GROUP BY doc_id, part, frequency, year(key_day)
), amounts AS (
    SELECT
        symbol, part AS statement_type, year(key_day)::INT AS fiscal_year, field AS line_item,
        amount
    FROM record_fields
    JOIN counted USING (doc_id, part, frequency, key_day)
    WHERE is_line_item AND amount IS NOT NULL
)
SELECT a.*, p.amount AS prior_amount, if(p.amount = 0, 0, a.amount / p.amount - 1) AS growth
FROM amounts a
LEFT JOIN amounts p ON p.symbol = a.symbol AND p.statement_type = a.statement_type
    AND p.line_item = a.line_item AND p.fiscal_year = a.fiscal_year - 1
