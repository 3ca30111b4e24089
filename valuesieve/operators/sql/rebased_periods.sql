-- The joined periods of landed symbols that have rebased prices, with the price at period end.
-- uses: join_statements, rebase_price_history
SELECT
    p.*,
    CASE WHEN p.period_end - d.price_date <= 10 THEN d.price_date END AS price_date,
    CASE WHEN p.period_end - d.price_date <= 10 THEN d.price END AS price
FROM join_statements p
ASOF LEFT JOIN rebase_price_history d ON p.symbol = d.symbol AND p.period_end >= d.price_date
WHERE p.symbol IN (SELECT symbol FROM rebase_price_history)
