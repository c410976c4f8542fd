SELECT a.vhc_type AS type_a, b.vhc_type AS type_b, count(DISTINCT collision_id) AS crash_count,
       count(DISTINCT collision_id) FILTER (injured > 0 OR killed > 0) AS injury_crashes
FROM tidy_vehicles AS a
JOIN tidy_vehicles AS b USING (collision_id)
LEFT JOIN crash_figures USING (collision_id)
WHERE a.vhc_type < b.vhc_type OR (a.vhc_type = b.vhc_type AND a.unique_id <> b.unique_id)
GROUP BY ALL
