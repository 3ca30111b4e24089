-- How many years meet each criterion, alone and with all earlier ones.
-- uses: year_criteria
SELECT
    fiscal_year, step_no, metric, count(*) AS tested,
    count(*) FILTER (value IS NULL) AS missing,
    count(*) FILTER (is_met) AS met_alone,
    count(*) FILTER (list_bool_and(flags[:step_no])) AS met_so_far
FROM year_criteria
GROUP BY ALL
