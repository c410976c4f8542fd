SELECT CASE grouping(borough, year, month)
           WHEN 0 THEN 'borough_month' WHEN 1 THEN 'borough_year' WHEN 3 THEN 'borough'
           WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'total'
       END AS grain,
       borough, year, month, count(*) AS crash_rows,
       count(DISTINCT collision_id) AS distinct_crashes,
       coalesce(sum(injured), 0)::BIGINT AS injured, coalesce(sum(killed), 0)::BIGINT AS killed
FROM tidy_crashes
GROUP BY ROLLUP (borough), ROLLUP (year, month)
HAVING count(*) > 0
