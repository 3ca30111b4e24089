-- Every earnings record, typed.
-- uses: document_records, record_fields
SELECT
    r.symbol, frequency, record_key, r.period_end,
    max(amount) FILTER (field = 'epsActual') AS eps,
    max(amount) FILTER (field = 'epsEstimate') AS eps_estimate,
    max(amount) FILTER (field = 'epsDifference') AS eps_difference,
    max(amount) FILTER (field = 'surprisePercent') AS surprise_percent
FROM document_records r
LEFT JOIN record_fields USING (doc_id, part, frequency, record_key)
WHERE r.fetch_id IS NULL AND part = 'Earnings'
GROUP BY ALL
