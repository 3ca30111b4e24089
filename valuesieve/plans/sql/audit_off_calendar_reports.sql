-- The reports whose keys are not dates of their fiscal calendar.
-- uses: document_records, calendar_symbols, fiscal_calendar
SELECT
    r.symbol, part AS statement_type, frequency, record_key AS report_key,
    CASE
        WHEN key_day IS NULL THEN 'bad_key'
        WHEN frequency = 'yearly'
            THEN if(y.symbol IS NULL, 'no_balance_sheet_year', 'other_date_in_year')
        WHEN key_day <> last_day(key_day) THEN 'not_month_end'
        WHEN (month(key_day) - year_end_month) % 3 <> 0 THEN 'off_cycle'
        ELSE 'outside_years'
    END AS reason
FROM document_records r
JOIN calendar_symbols s ON s.symbol = r.symbol
LEFT JOIN fiscal_calendar y ON y.symbol = r.symbol AND y.fiscal_year = year(key_day)
    AND y.period_label = 'Yearly'
ANTI JOIN fiscal_calendar c ON c.symbol = r.symbol AND c.period_end = key_day
    AND (c.period_label = 'Yearly') = (frequency = 'yearly')
WHERE fetch_id IS NULL AND part <> 'Earnings'
