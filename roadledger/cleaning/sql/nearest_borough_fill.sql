WITH targets AS (
    SELECT latitude, longitude, count(*) AS crash_rows
    FROM tidy_crashes WHERE located AND borough IS NULL GROUP BY ALL
),
distances AS (
    SELECT t.latitude, t.longitude, d.borough, 2 * 6371000 * asin(least(1, sqrt(
               sin(radians(d.latitude - t.latitude) / 2) ** 2
               + cos(radians(t.latitude)) * cos(radians(d.latitude))
                 * sin(radians(d.longitude - t.longitude) / 2) ** 2
           ))) AS metres
    FROM targets AS t
    JOIN tidy_crashes AS d ON d.latitude BETWEEN t.latitude - 0.003 AND t.latitude + 0.003
    WHERE d.located AND d.borough IS NOT NULL
),
nearest AS (
    SELECT * FROM distances
    WINDOW point AS (PARTITION BY latitude, longitude)
    QUALIFY min(metres) OVER point <= 300 AND metres <= min(metres) OVER point + 0.01
),
votes AS (
    SELECT latitude, longitude, borough, count(*) AS n, min(metres) AS metres
    FROM nearest GROUP BY ALL
)
SELECT latitude, longitude, crash_rows,
       first(borough ORDER BY n DESC, borough) AS borough, min(metres) AS metres
FROM targets LEFT JOIN votes USING (latitude, longitude)
GROUP BY ALL
