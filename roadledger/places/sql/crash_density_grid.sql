WITH cells AS (
    SELECT floor(latitude * 512)::INT AS cell_y, floor(longitude * 512)::INT AS cell_x,
           count(*) AS crash_count,
           coalesce(sum(injured), 0)::BIGINT AS injured, coalesce(sum(killed), 0)::BIGINT AS killed
    FROM tidy_crashes WHERE located GROUP BY ALL
)
SELECT own.*, sum(near.crash_count)::BIGINT AS neighbourhood_crashes
FROM cells AS own
JOIN cells AS near ON near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
                  AND near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
GROUP BY ALL
