-- The groups of screened symbols that chains of mutual nearest peers connect.
-- uses: scaled_candidates, nearest_peers
WITH RECURSIVE links AS (
    SELECT a.symbol, a.peer_symbol
    FROM nearest_peers a
    JOIN nearest_peers b ON b.symbol = a.peer_symbol AND b.peer_symbol = a.symbol
    WHERE a.place <= 3 AND b.place <= 3
), reachable AS (
    SELECT symbol, symbol AS member FROM scaled_candidates
    UNION
    SELECT r.symbol, l.peer_symbol FROM reachable r JOIN links l ON l.symbol = r.member
)
SELECT
    symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.symbol = r.symbol)::INT AS link_count
FROM reachable r
GROUP BY symbol
