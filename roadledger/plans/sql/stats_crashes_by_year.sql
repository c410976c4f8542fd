SELECT year, count(DISTINCT collision_id) AS total_crashes_am,
       count(collision_id) AS total_records_c,
       count(*) - count(borough) AS no_borough_data,
       count(*) - count(contr_f_vhc_1) AS no_contr_f_data
FROM reported_crashes
GROUP BY year
