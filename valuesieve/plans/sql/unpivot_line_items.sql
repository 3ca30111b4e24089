-- Every line item of every report.
-- uses: record_fields
SELECT
    symbol, part AS statement_type, frequency, record_key AS report_key, period_end,
    field AS line_item, item_text, amount
FROM record_fields
WHERE fetch_id IS NULL AND is_line_item
