-- What a build of the whole market reads, skips, builds and prices.
-- uses: build_outcomes
SELECT
    count(*) AS documents_read,
    count(*) FILTER (outcome = 'built') AS symbols_built,
    count(*) FILTER (outcome = 'rejected') AS symbols_skipped,
    coalesce(sum(period_rows), 0)::BIGINT AS rows_built,
    coalesce(sum(priced_rows), 0)::BIGINT AS rows_priced
FROM build_outcomes
