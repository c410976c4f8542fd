SELECT *, count(*) OVER record AS copies, count(DISTINCT persons) OVER record AS versions
FROM persons
WINDOW record AS (PARTITION BY unique_id)
QUALIFY row_number() OVER (
    PARTITION BY unique_id
    ORDER BY crash_date DESC, collision_id, crash_time, ejection, body_inj, person_inj, pos_in_vhc,
             safety_equip, person_type, age, sex, emot_status, contr_f
) = 1
