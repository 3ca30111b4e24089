-- Three forms of book value and the gap in each balance sheet.
-- uses: current_periods
SELECT
    symbol, frequency, period_end,
    total_assets - total_liab AS book_value,
    book_value - intangible_assets AS tangible_book_value,
    total_stockholder_equity - preferred_stock_total_equity AS common_book_value,
    book_value - total_stockholder_equity AS balance_gap
FROM current_periods
