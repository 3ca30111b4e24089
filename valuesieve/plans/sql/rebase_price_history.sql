-- Each symbol's history after its file and its downloads were applied in turn.
-- uses: traded_days, price_lines
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (
        PARTITION BY symbol ORDER BY fetch_id IS NOT NULL, fetched_at, fetch_id
    ) AS turn
    FROM (
        SELECT symbol, fetch_id, fetched_at, price_date, max(adjusted_close) AS quote
        FROM price_lines
        WHERE adjusted_close > 0
        GROUP BY ALL
    )
), turns AS MATERIALIZED (
    SELECT symbol, max(turn) AS last_turn FROM offered GROUP BY symbol
), history AS (
    -- A date has a null price until it is first quoted.
    SELECT
        symbol, price_date, 0 AS turn, coalesce(last_turn, 0) AS last_turn, price AS quoted_price,
        price
    FROM traded_days
    FULL JOIN (SELECT DISTINCT symbol, price_date FROM offered) USING (symbol, price_date)
    LEFT JOIN turns USING (symbol)
    UNION ALL
    SELECT
        h.symbol, h.price_date, h.turn + 1, last_turn, coalesce(quote, quoted_price),
        coalesce(quote, price * coalesce(median(quote / price) OVER (PARTITION BY h.symbol), 1))
    FROM history h
    LEFT JOIN offered o ON o.symbol = h.symbol AND o.price_date = h.price_date
        AND o.turn = h.turn + 1
    WHERE h.turn < last_turn
)
SELECT symbol, price_date, quoted_price, price FROM history WHERE turn = last_turn
