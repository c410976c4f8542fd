SELECT *, year(crash_date)::INT AS year FROM crashes WHERE year NOT IN (2013, 2022, 2023)
UNION ALL
SELECT *, year(crash_date)::INT AS year FROM typed_crashes WHERE year IN (2013, 2022, 2023)
