SELECT collision_id, crash_date, (injured > 0)::INT AS label
FROM crashes
WHERE injured IS NOT NULL AND year(crash_date) >= 2022
