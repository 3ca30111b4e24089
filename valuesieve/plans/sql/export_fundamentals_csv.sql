-- The fundamentals of the symbols that have a price file, as CSV gives them back.
-- uses: exported_metrics = period_metrics(file_priced_periods)
SELECT
    symbol, frequency, period_end, filing_date, nullif(currency_symbol, '') AS currency_symbol,
    fiscal_quarter, net_income, dividends_paid, common_stock_shares_outstanding,
    total_stockholder_equity, common_stock_total_equity, preferred_stock_total_equity,
    total_current_assets, total_current_liabilities, long_term_debt_total,
    short_long_term_debt_total, long_term_debt, current_long_term_debt, total_assets,
    total_liab, intangible_assets, eps, eps_estimate, eps_difference, surprise_percent, price,
    market_cap, roe, pe, dividends, dividend_yield, de, current_ratio, bvps, pb, eps_growth, peg
FROM exported_metrics
