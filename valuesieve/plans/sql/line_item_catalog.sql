-- Coverage, cell quality and wide-table name of every line item.
-- uses: unpivot_line_items
SELECT
    statement_type, line_item,
    line_item || CASE
        WHEN line_item = 'netIncome' OR count(*) OVER (PARTITION BY line_item) = 1 THEN ''
        WHEN statement_type = 'Balance_Sheet' THEN '_bs'
        WHEN statement_type = 'Cash_Flow' THEN '_cf'
        ELSE '_is'
    END AS column_name,
    count(DISTINCT symbol) AS symbol_count,
    count(*) AS report_count,
    count(*) FILTER (item_text IS NULL) AS null_count,
    count(amount) AS number_count,
    count(item_text) FILTER (amount IS NULL) AS bad_count
FROM unpivot_line_items
GROUP BY statement_type, line_item
