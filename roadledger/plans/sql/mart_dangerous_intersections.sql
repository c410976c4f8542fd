SELECT on_street_name AS primary_street, cross_street_name AS secondary_street,
       count(*) AS number_of_crashes
FROM reported_crashes
WHERE COLUMNS('itude|street') IS NOT NULL
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
LIMIT 10
