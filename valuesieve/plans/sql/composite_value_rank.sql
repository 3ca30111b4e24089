-- Each year's 25 common stocks with the lowest sum of three ranks.
-- uses: stored_years, load_ticker_universe
WITH year_ends AS (
    SELECT * FROM stored_years
    SEMI JOIN load_ticker_universe USING (symbol)
    QUALIFY period_end = max(period_end) OVER (PARTITION BY symbol, fiscal_year)
), ranked AS (
    SELECT
        fiscal_year, symbol, period_end,
        rank() OVER (PARTITION BY fiscal_year ORDER BY round(pe, 9)) AS pe_rank,
        rank() OVER (PARTITION BY fiscal_year ORDER BY round(pb, 9)) AS pb_rank,
        rank() OVER (PARTITION BY fiscal_year ORDER BY round(roe, 9) DESC) AS roe_rank,
        pe_rank + pb_rank + roe_rank AS rank_sum
    FROM year_ends
    WHERE pe > 0 AND pb > 0 AND roe IS NOT NULL
)
SELECT
    fiscal_year,
    (row_number() OVER (PARTITION BY fiscal_year ORDER BY rank_sum, symbol))::INT AS place,
    * EXCLUDE (fiscal_year)
FROM ranked
QUALIFY place <= 25
