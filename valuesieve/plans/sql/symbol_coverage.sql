-- What is listed, landed, priced and stored for every known symbol.
-- uses: document_bodies, current_periods
SELECT
    symbol,
    common IS NOT NULL AS is_listed,
    coalesce(common, false) AS is_common_stock,
    coalesce(filled, false) AS has_document,
    coalesce(days, 0) AS price_days, last_price_date,
    coalesce(periods, 0) AS stored_count, last_period_end,
    has_document AND stored_count = 0 AS awaits_build
FROM (
    SELECT code AS symbol, count(*) FILTER (security_type = 'Common Stock') > 0 AS common
    FROM tickers WHERE code IS NOT NULL GROUP BY code
)
FULL JOIN (
    SELECT symbol, body <> '' AS filled FROM document_bodies WHERE fetch_id IS NULL
) USING (symbol)
FULL JOIN (
    SELECT symbol, count(DISTINCT price_date) AS days, max(price_date) AS last_price_date
    FROM daily_prices GROUP BY symbol
) USING (symbol)
FULL JOIN (
    SELECT symbol, count(*) AS periods, max(period_end) AS last_period_end
    FROM current_periods GROUP BY symbol
) USING (symbol)
