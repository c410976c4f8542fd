SELECT *, (injury_crashes + fatal_crashes) / crash_count AS harm_rate
FROM (
    SELECT dr_lic_status, dr_sex, count(DISTINCT unique_id) AS drivers,
           count(DISTINCT collision_id) AS crash_count,
           count(DISTINCT collision_id) FILTER (killed <= 0 AND injured > 0) AS injury_crashes,
           count(DISTINCT collision_id) FILTER (killed > 0) AS fatal_crashes
    FROM vehicles JOIN crash_figures USING (collision_id)
    GROUP BY ALL
)
