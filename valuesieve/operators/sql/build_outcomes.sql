-- What a build that never stops makes of each document.
-- uses: scan_documents, build_fundamentals
SELECT
    symbol,
    if(verdict = 'ok' AND symbol IN (SELECT symbol FROM daily_prices), 'built', 'rejected')
        AS outcome,
    count(period_end) AS period_rows,
    count(price) AS priced_rows,
    max(period_end) AS last_period_end
FROM scan_documents
LEFT JOIN build_fundamentals USING (symbol)
GROUP BY symbol, verdict
