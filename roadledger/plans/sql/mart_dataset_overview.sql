WITH yearly AS (
    SELECT year,
           count(DISTINCT collision_id) FILTER (kind = 'C') AS ids,
           count(collision_id) FILTER (kind = 'C') AS c,
           count(collision_id) FILTER (kind = 'V') AS v,
           count(collision_id) FILTER (kind = 'P') AS p,
           ids - count(DISTINCT collision_id) FILTER (kind = 'V') AS no_vehicle,
           ids - count(DISTINCT collision_id) FILTER (kind = 'P') AS no_person,
           count(*) FILTER (kind = 'C' AND borough IS NULL) AS no_borough,
           count(*) FILTER (kind = 'C' AND contr_f_vhc_1 IS NULL) AS no_factor,
           count(*) FILTER (kind = 'V' AND vhc_type IS NULL) AS no_type,
           count(*) FILTER (kind = 'P' AND age IS NULL) AS no_age,
           count(*) FILTER (kind = 'P' AND coalesce(sex, 'U') = 'U') AS no_sex
    FROM stored
    WHERE year BETWEEN 2012 AND 2023
    GROUP BY year
    HAVING bool_or(kind = 'C')
)
SELECT year, ids AS total_crashes_am, v AS total_vhc_am, p AS total_person_am,
       no_vehicle AS no_vhc_data_am,
       round(10000 * no_vehicle / nullif(ids, 0)) / 100 AS no_vhc_data_pct,
       no_person AS no_person_data_am,
       round(10000 * no_person / nullif(ids, 0)) / 100 AS no_person_data_pct,
       no_borough AS no_borough_data,
       round(10000 * no_borough / nullif(c, 0)) / 100 AS no_borough_data_pct,
       no_factor AS no_contr_f_data,
       round(10000 * no_factor / nullif(c, 0)) / 100 AS no_contr_f_data_pct,
       no_type AS no_vhc_type_data,
       if(v = 0, 0, round(10000 * no_type / v) / 100) AS no_vhc_type_data_pct,
       no_age AS no_age_data,
       if(p = 0, 0, round(10000 * no_age / p) / 100) AS no_age_data_pct,
       no_sex AS no_sex_data,
       if(p = 0, 0, round(10000 * no_sex / p) / 100) AS no_sex_data_pct
FROM yearly
