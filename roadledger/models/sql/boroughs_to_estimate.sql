SELECT collision_id, crash_date, if(borough IS NULL, 'fill', 'test') AS purpose, borough
FROM tidy_crashes
WHERE located AND (borough IS NULL OR year >= 2022)
