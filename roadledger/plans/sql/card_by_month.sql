SELECT strftime(crash_date, '%Y-%m') AS date, count(*) AS total_crashes,
       coalesce(sum(injured), 0)::BIGINT AS crashes_with_injuries
FROM crashes
WHERE year(crash_date) BETWEEN 2016 AND 2022
GROUP BY ALL
