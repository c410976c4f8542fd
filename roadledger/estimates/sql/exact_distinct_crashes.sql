SELECT kind, year, count(*) AS row_count, count(DISTINCT collision_id) AS distinct_crashes
FROM stored
GROUP BY kind, ROLLUP (year)
