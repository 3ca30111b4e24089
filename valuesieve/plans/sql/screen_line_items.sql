-- The built periods that pass each standing filter on line items.
-- uses: build_fundamentals, matched_periods, record_fields
WITH items AS (
    SELECT m.symbol, m.frequency, m.period_end, map(list(part || ' ' || field), list(amount)) AS held
    FROM matched_periods m
    JOIN record_fields f USING (doc_id, frequency, period_end)
    WHERE m.fetch_id IS NULL AND is_line_item AND amount IS NOT NULL AND record_key = CASE part
        WHEN 'Balance_Sheet' THEN balance_key WHEN 'Cash_Flow' THEN cash_key ELSE income_key
    END
    GROUP BY ALL
)
SELECT
    filter_no, symbol, frequency, period_end,
    CASE
        WHEN per IS NULL THEN held[item] WHEN held[per] = 0 THEN 0 ELSE held[item] / held[per]
    END AS filter_value,
    cardinality(held)::INT AS item_count, price, market_cap
FROM build_fundamentals
JOIN items USING (symbol, frequency, period_end), (
    VALUES
        (1, 'Income_Statement grossProfit', 'Income_Statement totalRevenue', '>', 0.4::DOUBLE),
        (2, 'Cash_Flow capitalExpenditures', 'Income_Statement totalRevenue', '>', -0.05),
        (3, 'Balance_Sheet inventory', 'Balance_Sheet totalCurrentAssets', '<', 0.25),
        (4, 'Cash_Flow inventory', NULL, '<', 0),
        (5, 'Balance_Sheet Inventory', NULL, '>', 0),
        (6, 'Balance_Sheet other.reserves', NULL, '>', 0),
        (7, 'Income_Statement price', NULL, '>', 0)
) AS filters(filter_no, item, per, comparison, threshold)
WHERE if(comparison = '>', filter_value > threshold, filter_value < threshold)
