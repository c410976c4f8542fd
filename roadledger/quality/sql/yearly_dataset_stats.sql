SELECT kind, year, count(*) AS row_count, count(collision_id) AS rows_with_id,
       count(DISTINCT collision_id) AS distinct_crashes, max(crash_rows) AS largest_crash_rows
FROM (
    SELECT *, count(collision_id) OVER (PARTITION BY kind, year, collision_id) AS crash_rows
    FROM stored
)
GROUP BY kind, year
