WITH dated AS (
    SELECT borough, crash_date, 1 AS n FROM tidy_crashes WHERE year BETWEEN 2012 AND 2023
),
daily AS (
    SELECT borough, crash_date, sum(n)::BIGINT AS crash_count
    FROM (
        SELECT * FROM dated
        UNION ALL
        SELECT borough, DATE '2012-01-01' + unnest(range(4383))::INT, 0
        FROM (SELECT DISTINCT borough FROM dated)
    )
    GROUP BY ALL
),
compared AS (
    SELECT *, avg(crash_count) OVER baseline AS baseline_mean,
           stddev_samp(crash_count) OVER baseline AS baseline_sd
    FROM daily
    WINDOW baseline AS (
        PARTITION BY borough ORDER BY crash_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, (crash_count - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM compared
WHERE crash_date >= DATE '2012-01-29' AND crash_count >= 3
  AND crash_count > baseline_mean + 3 * baseline_sd + 0.000001
