SELECT year, vhc_type, count(*) AS vehicle_count, avg(age) AS mean_age,
       quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50,
       quantile_cont(age, 0.9) AS p90
FROM (SELECT *, greatest(year::DOUBLE - vhc_year, 0) AS age FROM tidy_vehicles)
WHERE vhc_year BETWEEN 1900 AND year + 1
GROUP BY ALL
