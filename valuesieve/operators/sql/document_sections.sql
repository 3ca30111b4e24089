-- Those of the eight sections of each document that are objects.
-- uses: document_bodies
SELECT doc_id, symbol, fetch_id, part, frequency, json_extract(doc, path) AS section
FROM document_bodies, (
    VALUES
        ('Balance_Sheet', 'quarterly', '$.Financials.Balance_Sheet.quarterly'),
        ('Balance_Sheet', 'yearly', '$.Financials.Balance_Sheet.yearly'),
        ('Cash_Flow', 'quarterly', '$.Financials.Cash_Flow.quarterly'),
        ('Cash_Flow', 'yearly', '$.Financials.Cash_Flow.yearly'),
        ('Income_Statement', 'quarterly', '$.Financials.Income_Statement.quarterly'),
        ('Income_Statement', 'yearly', '$.Financials.Income_Statement.yearly'),
        ('Earnings', 'quarterly', '$.Earnings.History'),
        ('Earnings', 'yearly', '$.Earnings.Annual')
) AS sections(part, frequency, path)
WHERE json_type(json_extract(doc, path)) = 'OBJECT'
