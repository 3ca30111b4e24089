-- Whether each valued trading day passes the value screen at that day's price.
-- uses: daily_valuation, stored_years
SELECT
    symbol, price_date, d.price,
    coalesce(
        d.market_cap > 50000000 AND d.pb < 2 AND d.dividend_yield > 0 AND d.pe < 20 AND roe_ok
        AND de_ok AND current_ratio_ok AND eps_growth_ok AND d.pe / (eps_growth * 100) < 2,
        false
    ) AS passing
FROM daily_valuation d
JOIN stored_years USING (symbol, period_end)
