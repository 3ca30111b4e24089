-- The current periods after those of the latest usable downloads have been upserted.
-- uses: current_periods, downloaded_periods
SELECT
    symbol, frequency, period_end, outcome, fetch_id, filing_date, price, eps, net_income,
    dividends_paid, common_stock_shares_outstanding, total_stockholder_equity,
    common_stock_total_equity, preferred_stock_total_equity, total_current_assets,
    total_current_liabilities, long_term_debt_total, short_long_term_debt_total, long_term_debt,
    current_long_term_debt, total_assets, total_liab, intangible_assets
FROM (
    SELECT d.*, if(c.row_id IS NULL, 'inserted', 'replaced') AS outcome
    FROM downloaded_periods d
    LEFT JOIN current_periods c USING (symbol, frequency, period_end)
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome
    FROM current_periods
    ANTI JOIN downloaded_periods USING (symbol, frequency, period_end)
)
