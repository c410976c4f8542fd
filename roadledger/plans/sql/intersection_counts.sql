SELECT on_street_name, cross_street_name, count(*) AS number_of_crashes
FROM reported_crashes
WHERE COLUMNS('itude|street') IS NOT NULL
GROUP BY ALL
