-- The symbols that should have filed a quarter since their last download, with the first such one.
-- uses: current_periods, document_bodies
WITH fetched AS (
    SELECT symbol, make_timestamp(epoch_us(max(fetched_at)))::DATE AS last_fetched_on
    FROM document_bodies
    WHERE body <> ''
    GROUP BY symbol
), delays AS (
    SELECT *, if(frequency = 'quarterly' AND filing_date >= period_end, filing_date - period_end, NULL) AS days
    FROM current_periods
), companies AS (
    SELECT
        symbol, max(period_end) AS newest,
        ceil(coalesce(median(days), (SELECT median(days) FROM delays), 45))::INT AS delay
    FROM delays
    GROUP BY symbol
), coming AS (
    SELECT symbol, last_day(newest + to_months(3 * n::INT)) AS next_end, next_end + delay AS due
    FROM companies, range(1, 400) AS quarters(n)
)
SELECT
    symbol, min(next_end) AS period_end, min(due) AS expected_on, last_fetched_on,
    row_number() OVER (ORDER BY min(due), symbol) AS call_no
FROM coming
LEFT JOIN fetched USING (symbol)
WHERE last_fetched_on >= due IS NOT TRUE AND due <= (SELECT max(last_fetched_on) FROM fetched)
GROUP BY symbol, last_fetched_on
QUALIFY call_no <= 150000
