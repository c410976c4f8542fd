SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS grain,
       year, month, count(*) AS crash_count, count(DISTINCT (street_a, street_b)) AS intersections
FROM tidy_crashes
WHERE street_a IS NOT NULL
GROUP BY ROLLUP (year, month)
HAVING count(*) > 0
