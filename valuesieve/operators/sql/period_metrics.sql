-- The priced periods of the relation $input with their ratios, EPS growth and PEG.
WITH valued AS (
    SELECT *,
        common_stock_shares_outstanding AS shares,
        total_stockholder_equity AS equity,
        price * shares AS market_cap,
        CASE
            WHEN common_stock_total_equity = 0 THEN 0 ELSE net_income / common_stock_total_equity
        END AS roe,
        CASE WHEN eps = 0 THEN 0 ELSE price / eps END AS pe,
        CASE WHEN shares = 0 THEN 0 ELSE dividends_paid / shares END AS dividends,
        CASE WHEN price = 0 THEN 0 ELSE dividends_paid / price END AS dividend_yield,
        CASE
            WHEN equity = 0 THEN 0 ELSE (long_term_debt_total + short_long_term_debt_total) / equity
        END AS de,
        CASE
            WHEN total_current_liabilities = 0 THEN 0
            ELSE total_current_assets / total_current_liabilities
        END AS current_ratio,
        CASE WHEN shares = 0 THEN 0 ELSE equity / shares END AS bvps,
        CASE WHEN bvps = 0 THEN 0 ELSE price / bvps END AS pb,
        first_value(eps IGNORE NULLS) OVER (
            PARTITION BY symbol, frequency ORDER BY period_end
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS padded_eps
    FROM $input
), based AS (
    SELECT *,
        lag(padded_eps, if(frequency = 'yearly', 1, 4)) OVER (
            PARTITION BY symbol, frequency ORDER BY period_end
        ) AS base_eps
    FROM valued
)
SELECT *,
    padded_eps / nullif(base_eps, 0) - 1 AS eps_growth,
    CASE
        WHEN eps_growth = 0 OR (base_eps = 0 AND eps <> 0 AND pe IS NOT NULL) THEN 0
        ELSE pe / (eps_growth * 100)
    END AS peg
FROM based
