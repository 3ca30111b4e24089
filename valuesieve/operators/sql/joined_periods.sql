-- The typed periods of every usable document and download.
-- uses: matched_periods, record_fields
WITH numbers AS (
    SELECT doc_id, part, frequency, record_key, map(list(field), list(amount)) AS figures
    FROM record_fields
    GROUP BY ALL
)
SELECT
    m.fetch_id, m.symbol, m.frequency, m.period_end,
    CASE
        WHEN regexp_full_match(filed, '\d{4}-\d{2}-\d{2}') AND filed >= '0001'
        THEN try_cast(filed AS DATE)
    END AS filing_date,
    currency AS currency_symbol,
    CASE
        WHEN m.frequency = 'yearly' THEN 'Yearly'
        ELSE CASE (month(m.period_end) - year_end_month + 12) % 12
            WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 0 THEN 'Q4'
        END
    END AS fiscal_quarter,
    c.figures['netIncome'] AS net_income,
    c.figures['dividendsPaid'] AS dividends_paid,
    b.figures['commonStockSharesOutstanding'] AS common_stock_shares_outstanding,
    b.figures['totalStockholderEquity'] AS total_stockholder_equity,
    b.figures['commonStockTotalEquity'] AS common_stock_total_equity,
    b.figures['preferredStockTotalEquity'] AS preferred_stock_total_equity,
    b.figures['totalCurrentAssets'] AS total_current_assets,
    b.figures['totalCurrentLiabilities'] AS total_current_liabilities,
    b.figures['longTermDebtTotal'] AS long_term_debt_total,
    b.figures['shortLongTermDebtTotal'] AS short_long_term_debt_total,
    b.figures['longTermDebt'] AS long_term_debt,
    b.figures['currentLongTermDebt'] AS current_long_term_debt,
    b.figures['totalAssets'] AS total_assets,
    b.figures['totalLiab'] AS total_liab,
    b.figures['intangibleAssets'] AS intangible_assets,
    e.figures['epsActual'] AS eps,
    e.figures['epsEstimate'] AS eps_estimate,
    e.figures['epsDifference'] AS eps_difference,
    e.figures['surprisePercent'] AS surprise_percent
FROM matched_periods m
JOIN numbers b ON b.doc_id = m.doc_id AND b.frequency = m.frequency
    AND b.part = 'Balance_Sheet' AND b.record_key = balance_key
JOIN numbers c ON c.doc_id = m.doc_id AND c.frequency = m.frequency
    AND c.part = 'Cash_Flow' AND c.record_key = cash_key
JOIN numbers e ON e.doc_id = m.doc_id AND e.frequency = m.frequency
    AND e.part = 'Earnings' AND e.record_key = earnings_key
WHERE reason IS NULL
