-- The English month names with their numbers.
SELECT month::INT AS month, monthname(make_date(2000, month, 1)) AS name
FROM range(1, 13) AS months(month)
