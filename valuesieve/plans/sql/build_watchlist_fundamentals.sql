-- The fundamentals of watched symbols, as CSV gives them back.
-- uses: build_fundamentals
SELECT
    symbol, frequency, period_end, filing_date, nullif(currency_symbol, '') AS currency_symbol,
    fiscal_quarter, eps, price, market_cap, roe, pe, dividends, dividend_yield, de,
    current_ratio, bvps, pb, eps_growth, peg, watchlist_count
FROM build_fundamentals
JOIN (
    SELECT symbol, count(DISTINCT watchlist_id) AS watchlist_count FROM watchlists GROUP BY symbol
) USING (symbol)
