-- The winning records of each date in usable documents, and the reason, if any, why they do not
-- join.
-- uses: document_records, document_verdicts
WITH winners AS (
    SELECT *, record ->> 'filing_date' AS filed, record ->> 'currency_symbol' AS currency,
        record ->> 'netIncome' AS income
    FROM document_records
    WHERE period_end IS NOT NULL
    QUALIFY record_key = max(record_key) OVER (PARTITION BY doc_id, part, frequency, period_end)
)
SELECT
    doc_id, v.symbol, v.fetch_id, v.year_end_month, frequency, period_end, b.filed, b.currency,
    b.record_key AS balance_key, c.record_key AS cash_key, i.record_key AS income_key,
    e.record_key AS earnings_key,
    CASE
        WHEN b.part IS NULL THEN 'no_balance_sheet'
        WHEN c.part IS NULL THEN 'no_cash_flow'
        WHEN i.part IS NULL THEN 'no_income_statement'
        WHEN e.part IS NULL THEN 'no_earnings'
        WHEN b.filed IS DISTINCT FROM c.filed OR b.filed IS DISTINCT FROM i.filed
            THEN 'filing_date_differs'
        WHEN b.currency IS DISTINCT FROM c.currency OR b.currency IS DISTINCT FROM i.currency
            THEN 'currency_differs'
        WHEN c.income IS DISTINCT FROM i.income THEN 'net_income_differs'
    END AS reason
FROM (SELECT DISTINCT doc_id, frequency, period_end FROM winners WHERE part <> 'Earnings')
JOIN document_verdicts v USING (doc_id)
LEFT JOIN (FROM winners WHERE part = 'Balance_Sheet') b USING (doc_id, frequency, period_end)
LEFT JOIN (FROM winners WHERE part = 'Cash_Flow') c USING (doc_id, frequency, period_end)
LEFT JOIN (FROM winners WHERE part = 'Income_Statement') i USING (doc_id, frequency, period_end)
LEFT JOIN (FROM winners WHERE part = 'Earnings') e USING (doc_id, frequency, period_end)
WHERE v.verdict = 'ok'
