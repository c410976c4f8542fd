SELECT year, strftime(clock, '%H:%M') AS time_of_day, crash_count,
       sum(crash_count) OVER (PARTITION BY year, hour(clock))
           * sum(crash_count) OVER (PARTITION BY year, minute(clock))
           / sum(crash_count) OVER (PARTITION BY year) AS expected
FROM (
    SELECT year, DATE '2000-01-01' + date_trunc('minute', moment)::TIME AS clock,
           count(*) AS crash_count
    FROM tidy_crashes WHERE moment IS NOT NULL GROUP BY ALL
)
QUALIFY sqrt(crash_count) - sqrt(expected) >= 2.5
