WITH RECURSIVE cells AS (
    SELECT floor(latitude * 512)::INT AS cell_y, floor(longitude * 512)::INT AS cell_x,
           count(*) AS crash_count
    FROM tidy_crashes WHERE located GROUP BY ALL
),
dense AS (
    SELECT * FROM cells QUALIFY crash_count * count(*) OVER () >= 2 * sum(crash_count) OVER ()
),
reachable AS (
    SELECT *, cell_y AS y, cell_x AS x, crash_count AS n FROM dense
    UNION
    SELECT reachable.cell_y, reachable.cell_x, reachable.crash_count, dense.*
    FROM reachable
    JOIN dense ON dense.cell_y BETWEEN y - 1 AND y + 1 AND dense.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, crash_count, min(y) AS region_y, first(x ORDER BY y, x) AS region_x,
       count(*) AS region_cells, sum(n)::BIGINT AS region_crashes
FROM reachable
GROUP BY ALL
