-- A full build of the files that are left once both logs have landed.
-- uses: landed_metrics = period_metrics(landed_periods)
SELECT
    symbol, frequency, period_end, fetch_id AS document_fetch_id, price_fetch_id, filing_date,
    fiscal_quarter, net_income, eps, price, market_cap, pb, dividend_yield, pe, roe, de,
    current_ratio, eps_growth, peg
FROM landed_metrics
