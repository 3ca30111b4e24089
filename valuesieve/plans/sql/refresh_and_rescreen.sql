-- Who entered or left the screen through a refresh.
-- uses: latest_years, refreshed_metrics = period_metrics(upsert_refreshed_periods)
-- uses: refreshed_years = year_flags(refreshed_metrics)
SELECT
    symbol, b.period_end AS period_before, a.period_end AS period_after,
    coalesce(b.passes, false) AS passed_before,
    coalesce(a.passes, false) AS passes_after,
    if(passed_before, if(passes_after, 'stayed', 'left'), if(passes_after, 'entered', 'out'))
        AS movement
FROM (SELECT DISTINCT symbol FROM upsert_refreshed_periods WHERE outcome <> 'kept')
LEFT JOIN latest_years b USING (symbol)
LEFT JOIN (
    SELECT * FROM refreshed_years QUALIFY period_end = max(period_end) OVER (PARTITION BY symbol)
) a USING (symbol)
