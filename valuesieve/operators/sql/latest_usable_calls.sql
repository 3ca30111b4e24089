-- Each symbol's latest document download that is usable.
-- uses: document_verdicts
SELECT fetch_id
FROM document_verdicts
WHERE fetch_id IS NOT NULL AND verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1
