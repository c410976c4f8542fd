SELECT collision_id, count(*) AS row_count, count(DISTINCT crash_date) AS day_count,
       min(crash_date) AS first_date, max(crash_date) AS last_date
FROM stored
WHERE collision_id IS NOT NULL
GROUP BY collision_id
HAVING day_count >= 5
