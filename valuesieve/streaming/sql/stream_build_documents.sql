-- The headline columns of the fundamentals once every document has landed.
-- uses: build_fundamentals
SELECT
    symbol, frequency, period_end, filing_date, currency_symbol, fiscal_quarter, eps, price,
    market_cap, roe, pe, dividends, dividend_yield, de, current_ratio, bvps, pb, eps_growth, peg
FROM build_fundamentals
