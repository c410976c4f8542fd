SELECT year, person_type, person_inj, n AS person_count,
       ages[(n + 9) // 10] AS p10, ages[(n + 1) // 2] AS p50, ages[(9 * n + 9) // 10] AS p90
FROM (
    SELECT year, person_type, person_inj, count(*) AS n, list_sort(list(age)) AS ages
    FROM stored
    WHERE age BETWEEN 0 AND 120
    GROUP BY ALL
)
