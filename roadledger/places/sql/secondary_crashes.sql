WITH reports AS (
    SELECT collision_id, radians(latitude) AS y, radians(longitude) AS x,
           epoch(moment)::BIGINT AS second
    FROM tidy_crashes WHERE located AND moment IS NOT NULL
)
SELECT a.collision_id, count(DISTINCT b.collision_id) AS earlier_crashes,
       first(b.collision_id ORDER BY a.second - b.second, b.collision_id) AS primary_id,
       min(a.second - b.second) AS delay_seconds
FROM reports AS a JOIN reports AS b ON b.second BETWEEN a.second - 3600 AND a.second - 1
WHERE a.collision_id <> b.collision_id
  AND 2 * 6371000 * asin(least(1, sqrt(
      sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2
  ))) <= 250
GROUP BY a.collision_id
