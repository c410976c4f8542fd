SELECT collision_id, crash_date, street_a, street_b,
       count(*) FILTER (located) OVER place AS donors,
       median(latitude) FILTER (located) OVER place AS filled_latitude,
       median(longitude) FILTER (located) OVER place AS filled_longitude
FROM tidy_crashes
WHERE street_a IS NOT NULL
WINDOW place AS (PARTITION BY street_a, street_b)
QUALIFY NOT located
