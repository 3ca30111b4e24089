-- The current periods of watched symbols.
-- uses: current_periods
SELECT
    symbol, frequency, period_end, filing_date, price, eps, net_income, dividends_paid,
    common_stock_shares_outstanding, total_stockholder_equity, common_stock_total_equity,
    preferred_stock_total_equity, total_current_assets, total_current_liabilities,
    long_term_debt_total, short_long_term_debt_total, long_term_debt, current_long_term_debt,
    total_assets, total_liab, intangible_assets
FROM current_periods
SEMI JOIN watchlists USING (symbol)
