SELECT crash_figures.*,
       coalesce(vehicle_count, 0) AS vehicle_count, coalesce(unlicensed, 0) AS unlicensed_drivers,
       coalesce(person_count, 0) AS person_count,
       coalesce(pedestrians, 0) AS pedestrians, coalesce(bicyclists, 0) AS bicyclists,
       youngest_age, coalesce(vehicle_types, []) AS vehicle_types
FROM crash_figures
LEFT JOIN (
    SELECT collision_id, count(DISTINCT unique_id) AS vehicle_count,
           count(DISTINCT unique_id) FILTER (dr_lic_status = 'Unlicensed') AS unlicensed,
           list_sort(list_distinct(list(vhc_type))) AS vehicle_types
    FROM tidy_vehicles GROUP BY collision_id
) USING (collision_id)
LEFT JOIN (
    SELECT collision_id, count(DISTINCT unique_id) AS person_count,
           count(DISTINCT unique_id) FILTER (person_type = 'Pedestrian') AS pedestrians,
           count(DISTINCT unique_id) FILTER (person_type = 'Bicyclist') AS bicyclists,
           min(age) FILTER (age BETWEEN 0 AND 120) AS youngest_age
    FROM persons GROUP BY collision_id
) USING (collision_id)
