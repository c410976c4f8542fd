WITH dated AS (
    SELECT street_a, street_b, year, 1 AS n
    FROM tidy_crashes WHERE street_a IS NOT NULL AND year BETWEEN 2012 AND 2023
),
yearly AS (
    SELECT street_a, street_b, year, sum(n) AS n
    FROM (
        SELECT * FROM dated
        UNION ALL SELECT street_a, street_b, unnest(range(2012, 2024)), 0 FROM dated
    )
    GROUP BY ALL
)
SELECT street_a, street_b, sum(n)::BIGINT AS crash_count, round(regr_slope(n, year), 4) AS slope,
       first(year ORDER BY n DESC, year)::INT AS peak_year,
       (count(*) FILTER (n > 0))::INT AS active_years
FROM yearly
GROUP BY ALL
HAVING sum(n) >= 12
