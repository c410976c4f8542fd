SELECT on_street_name AS street, count(*) AS crash_count, sum(count(*)) OVER () AS total_rows
FROM tidy_crashes
WHERE street IS NOT NULL
GROUP BY street
QUALIFY 200 * crash_count >= total_rows
