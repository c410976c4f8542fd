SELECT *, 1000 * (pedestrians + bicyclists) / crash_count AS per_1000_crashes
FROM (
    SELECT vhc_type, count(DISTINCT collision_id) AS crash_count,
           count(DISTINCT casualty) FILTER (person_type = 'Pedestrian') AS pedestrians,
           count(DISTINCT casualty) FILTER (person_type = 'Bicyclist') AS bicyclists
    FROM tidy_vehicles
    LEFT JOIN (
        SELECT collision_id, [collision_id, unique_id] AS casualty, person_type
        FROM persons WHERE person_inj IN ('Injured', 'Killed')
    ) USING (collision_id)
    WHERE collision_id IS NOT NULL AND vhc_type IS NOT NULL
    GROUP BY vhc_type
)
