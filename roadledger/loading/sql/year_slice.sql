SELECT *, year(crash_date)::INT AS year
FROM vehicles
WHERE year(crash_date) IN (2012, 2016, 2020, 2030)
