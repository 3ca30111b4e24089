-- The priced periods of each symbol's latest usable download.
-- uses: joined_periods, latest_usable_calls, quoted_days = day_prices(daily_prices)
SELECT p.*, CASE WHEN p.period_end - d.price_date <= 10 THEN d.price END AS price
FROM joined_periods p
ASOF LEFT JOIN quoted_days d ON p.symbol = d.symbol AND p.period_end >= d.price_date
WHERE p.fetch_id IN (SELECT fetch_id FROM latest_usable_calls)
