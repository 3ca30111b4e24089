-- The line items whose quarters miss the annual figure by more than 1.
-- uses: record_fields, fiscal_calendar
WITH cells AS (
    SELECT
        f.symbol, part AS statement_type, fiscal_year, field AS line_item,
        max(amount) FILTER (period_label = 'Q1') AS q1,
        max(amount) FILTER (period_label = 'Q2') AS q2,
        max(amount) FILTER (period_label = 'Q3') AS q3,
        max(amount) FILTER (period_label = 'Q4') AS q4,
        max(amount) FILTER (period_label = 'Yearly') AS yearly
    FROM record_fields f
    JOIN fiscal_calendar c ON c.symbol = f.symbol AND c.period_end = f.key_day
        AND (period_label = 'Yearly') = (frequency = 'yearly')
    WHERE fetch_id IS NULL AND is_line_item
    GROUP BY ALL
)
SELECT
    symbol, statement_type, fiscal_year, line_item,
    if(statement_type = 'Balance_Sheet', q4, q1 + q2 + q3 + q4) AS from_quarters,
    yearly AS from_year,
    from_year - from_quarters AS difference
FROM cells
WHERE abs(difference) > 1
