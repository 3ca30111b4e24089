-- The periods of each symbol's latest usable download.
-- uses: joined_periods, latest_usable_calls
SELECT
    symbol, frequency, period_end, fetch_id, filing_date, fiscal_quarter, eps, net_income,
    dividends_paid, total_stockholder_equity
FROM joined_periods
SEMI JOIN latest_usable_calls USING (fetch_id)
