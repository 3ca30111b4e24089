-- Each stock's last P/E and P/B beside the range of the positive ones at which it has traded.
-- uses: daily_valuation
SELECT
    symbol, count(*) AS valued_days, max(price_date) AS price_date,
    arg_max_null(pe, price_date) AS pe,
    min(pe) FILTER (pe > 0) AS low_pe,
    median(pe) FILTER (pe > 0) AS median_pe,
    max(pe) FILTER (pe > 0) AS high_pe,
    arg_max_null(pb, price_date) AS pb,
    min(pb) FILTER (pb > 0) AS low_pb,
    median(pb) FILTER (pb > 0) AS median_pb,
    max(pb) FILTER (pb > 0) AS high_pb
FROM daily_valuation
GROUP BY symbol
