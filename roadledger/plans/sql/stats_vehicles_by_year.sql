SELECT year, count(DISTINCT collision_id) AS crashes_with_vehicles_am,
       count(collision_id) AS total_vhc_am,
       count(*) - count(vhc_type) AS no_vhc_type_data
FROM stored
WHERE kind = 'V' AND year BETWEEN 2012 AND 2023
GROUP BY year
