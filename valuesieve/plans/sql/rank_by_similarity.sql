-- The screened symbols in order of their distance from the largest.
-- uses: scaled_candidates
SELECT
    c.symbol, c.period_end, anchor.symbol AS anchor_symbol,
    list_distance(c.vector, anchor.vector) AS distance,
    row_number() OVER (ORDER BY round(distance, 9), c.symbol) AS place
FROM scaled_candidates c, (FROM scaled_candidates ORDER BY market_cap DESC, symbol LIMIT 1) anchor
