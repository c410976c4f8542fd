WITH dated AS (
    SELECT borough, (year - 2012) * 12 + month - 1 AS slot, 1 AS n
    FROM tidy_crashes WHERE year BETWEEN 2012 AND 2023
),
counted AS (
    SELECT borough, slot, sum(n)::BIGINT AS n
    FROM (
        SELECT * FROM dated
        UNION ALL SELECT borough, unnest(range(144)), 0 FROM (SELECT DISTINCT borough FROM dated)
    )
    GROUP BY ALL
)
SELECT borough, (2012 + slot // 12)::INT AS year, (slot % 12 + 1)::INT AS month, n AS crash_count,
       lag(n, 12) OVER series AS previous_year,
       n / nullif(lag(n, 12) OVER series, 0) AS ratio,
       (sum(n) OVER (PARTITION BY borough, slot // 12 ORDER BY slot))::BIGINT AS year_to_date,
       if(slot >= 11, sum(n) OVER (series ROWS 11 PRECEDING), NULL)::BIGINT AS trailing_12
FROM counted
WINDOW series AS (PARTITION BY borough ORDER BY slot)
