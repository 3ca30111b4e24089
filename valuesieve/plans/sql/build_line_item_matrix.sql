-- The raw text of each line item by fiscal year, with a column per quarter.
-- uses: record_fields, fiscal_calendar
SELECT
    f.symbol, fiscal_year, field AS line_item,
    max(item_text) FILTER (period_label = 'Q1') AS q1,
    max(item_text) FILTER (period_label = 'Q2') AS q2,
    max(item_text) FILTER (period_label = 'Q3') AS q3,
    max(item_text) FILTER (period_label = 'Q4') AS q4,
    max(item_text) FILTER (period_label = 'Yearly') AS yearly,
    part AS statement_type
FROM record_fields f
JOIN fiscal_calendar c ON c.symbol = f.symbol AND c.period_end = f.key_day
    AND (period_label = 'Yearly') = (frequency = 'yearly')
WHERE fetch_id IS NULL AND is_line_item
GROUP BY ALL
