-- The price at each reported period end.
-- uses: document_records, quoted_days = day_prices(daily_prices)
SELECT p.symbol, period_end, price_date, price, (period_end - price_date)::INT AS days_old
FROM (
    SELECT DISTINCT symbol, period_end
    FROM document_records
    WHERE fetch_id IS NULL AND part <> 'Earnings' AND period_end IS NOT NULL
) p
LEFT JOIN quoted_days d ON d.symbol = p.symbol AND price_date BETWEEN period_end - 10 AND period_end
QUALIFY row_number() OVER (PARTITION BY p.symbol, period_end ORDER BY price_date DESC) = 1
