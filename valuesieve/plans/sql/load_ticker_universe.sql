-- The common stocks with their numbers of listings.
SELECT code AS symbol, count(*) AS listings
FROM tickers
WHERE security_type = 'Common Stock' AND code IS NOT NULL
GROUP BY code
