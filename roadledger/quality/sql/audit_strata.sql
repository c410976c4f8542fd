SELECT year, borough, list(DISTINCT collision_id) AS members, median(collision_id) AS median_id
FROM tidy_crashes
WHERE collision_id IS NOT NULL
GROUP BY ALL
