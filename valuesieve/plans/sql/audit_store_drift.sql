-- The periods in stored symbols' documents that the store lacks or holds differently.
-- uses: join_statements, current_periods
SELECT
    symbol, frequency, period_end, if(row_id IS NULL, 'not_stored', 'changed') AS drift,
    if(row_id IS NULL, NULL, concat_ws(
        ',',
        if(d.filing_date IS DISTINCT FROM s.filing_date, 'filing_date', NULL),
        if(d.currency_symbol IS DISTINCT FROM s.currency_symbol, 'currency_symbol', NULL),
        if(d.eps IS DISTINCT FROM s.eps, 'eps', NULL),
        if(d.net_income IS DISTINCT FROM s.net_income, 'net_income', NULL),
        if(d.dividends_paid IS DISTINCT FROM s.dividends_paid, 'dividends_paid', NULL),
        if(d.common_stock_shares_outstanding IS DISTINCT FROM s.common_stock_shares_outstanding,
            'common_stock_shares_outstanding', NULL),
        if(d.total_stockholder_equity IS DISTINCT FROM s.total_stockholder_equity,
            'total_stockholder_equity', NULL),
        if(d.common_stock_total_equity IS DISTINCT FROM s.common_stock_total_equity,
            'common_stock_total_equity', NULL),
        if(d.preferred_stock_total_equity IS DISTINCT FROM s.preferred_stock_total_equity,
            'preferred_stock_total_equity', NULL),
        if(d.total_current_assets IS DISTINCT FROM s.total_current_assets,
            'total_current_assets', NULL),
        if(d.total_current_liabilities IS DISTINCT FROM s.total_current_liabilities,
            'total_current_liabilities', NULL),
        if(d.long_term_debt_total IS DISTINCT FROM s.long_term_debt_total,
            'long_term_debt_total', NULL),
        if(d.short_long_term_debt_total IS DISTINCT FROM s.short_long_term_debt_total,
            'short_long_term_debt_total', NULL),
        if(d.long_term_debt IS DISTINCT FROM s.long_term_debt, 'long_term_debt', NULL),
        if(d.current_long_term_debt IS DISTINCT FROM s.current_long_term_debt,
            'current_long_term_debt', NULL),
        if(d.total_assets IS DISTINCT FROM s.total_assets, 'total_assets', NULL),
        if(d.total_liab IS DISTINCT FROM s.total_liab, 'total_liab', NULL),
        if(d.intangible_assets IS DISTINCT FROM s.intangible_assets, 'intangible_assets', NULL)
    )) AS changed_columns
FROM join_statements d
LEFT JOIN current_periods s USING (symbol, frequency, period_end)
WHERE symbol IN (SELECT symbol FROM stored_periods) AND changed_columns IS DISTINCT FROM ''
