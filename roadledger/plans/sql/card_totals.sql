SELECT sum(c)::BIGINT AS total_crashes, sum(v)::BIGINT AS total_vehicles,
       sum(p)::BIGINT AS total_persons
FROM (
    SELECT count(DISTINCT collision_id) FILTER (kind = 'C') AS c,
           count(collision_id) FILTER (kind = 'V') AS v,
           count(collision_id) FILTER (kind = 'P') AS p
    FROM stored
    WHERE year IN (SELECT year FROM reported_crashes)
    GROUP BY year
)
