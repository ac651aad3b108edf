WITH reports AS (
    SELECT id, ids, mag, lower(magtype) AS method FROM stored_earthquakes WHERE mag BETWEEN -2 AND 10
),
mentions AS (SELECT id AS a, trim(unnest(string_split(ids, ',')), ' ') AS b FROM reports),
pairs AS (
    SELECT f.method AS from_type, t.method AS to_type, f.mag AS x, t.mag AS y
    FROM (SELECT a, b FROM mentions UNION SELECT b, a FROM mentions)
    JOIN reports f ON f.id = a JOIN reports t ON t.id = b
    WHERE f.method < t.method
),
fits AS (
    SELECT from_type, to_type, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY ALL HAVING count(*) >= 5 AND min(x) < max(x)
)
SELECT from_type, to_type, count(*) AS pair_count, slope, intercept,
       sqrt(avg((y - slope * x - intercept) ^ 2)) AS rmse
FROM pairs LEFT JOIN fits USING (from_type, to_type)
GROUP BY ALL
