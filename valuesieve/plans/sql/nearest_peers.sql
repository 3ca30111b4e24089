-- Each screened symbol's five nearest others, by brute force.
-- uses: scaled_candidates
SELECT
    symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY round(distance, 9), peer_symbol))::INT
        AS place,
    peer_symbol, distance
FROM (
    SELECT a.symbol, b.symbol AS peer_symbol, list_distance(a.vector, b.vector) AS distance
    FROM scaled_candidates a
    JOIN scaled_candidates b ON a.symbol <> b.symbol
)
QUALIFY place <= 5
