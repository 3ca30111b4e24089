-- Each UTC day's distinct calls against the budget.
-- uses: distinct_calls
SELECT
    make_timestamp(epoch_us(fetched_at))::DATE AS call_date,
    count(*) FILTER (dataset = 'documents') AS document_calls,
    count(*) FILTER (dataset = 'prices') AS price_calls,
    count(*) FILTER (NOT succeeded) AS failed_calls,
    150000 - count(*) AS budget_left
FROM distinct_calls
GROUP BY call_date
