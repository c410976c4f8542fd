SELECT borough,
       (row_number() OVER (
           PARTITION BY borough ORDER BY injured + killed DESC, crash_count DESC, street_a, street_b
       ))::INT AS place,
       * EXCLUDE (borough)
FROM (
    SELECT borough, street_a, street_b, count(*) AS crash_count,
           coalesce(sum(injured), 0)::BIGINT AS injured, coalesce(sum(killed), 0)::BIGINT AS killed
    FROM tidy_crashes
    WHERE street_a IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
