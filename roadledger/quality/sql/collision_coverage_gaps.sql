SELECT collision_id,
       count(*) FILTER (kind = 'C') AS crash_rows,
       count(*) FILTER (kind = 'V') AS vehicle_rows,
       count(*) FILTER (kind = 'P') AS person_rows,
       min(crash_date) AS first_date, bool_and(kind <> 'C') AS orphan
FROM stored
WHERE collision_id IS NOT NULL
GROUP BY collision_id
HAVING count(DISTINCT kind) < 3
