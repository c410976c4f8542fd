SELECT street_a, street_b, count(*) FILTER (year BETWEEN 2012 AND 2022) AS history,
       count(*) FILTER (year = 2022) AS crashes_2022, count(*) FILTER (year = 2023) AS crashes_2023
FROM tidy_crashes
WHERE street_a IS NOT NULL
GROUP BY ALL
HAVING history > 0
