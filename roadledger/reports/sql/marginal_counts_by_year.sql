SELECT year, dimension, value, count(*) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY year, dimension) AS share
FROM reported_crashes, LATERAL (VALUES
    ('injured', injured::VARCHAR), ('killed', killed::VARCHAR), ('borough', borough),
    ('vhc_type', vhc_1_code), ('contr_f', contr_f_vhc_1)
) AS dimensions(dimension, value)
GROUP BY year, dimension, value
