SELECT year, injured, n AS inj_am, NULL::INT AS killed, NULL::BIGINT AS killed_am,
       borough, n AS borough_am, vhc_1_code AS vhc_type, n AS vhc_type_am,
       contr_f_vhc_1 AS contr_f, n AS contr_f_am
FROM (
    SELECT year, injured, borough, vhc_1_code, contr_f_vhc_1, count(*) AS n
    FROM reported_crashes
    GROUP BY ALL
)
