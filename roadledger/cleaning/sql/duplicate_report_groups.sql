WITH RECURSIVE links AS (
    SELECT DISTINCT a.collision_id AS one, b.collision_id AS other
    FROM tidy_crashes AS a JOIN tidy_crashes AS b USING (street_a, street_b)
    WHERE a.collision_id <> b.collision_id AND abs(epoch(a.moment) - epoch(b.moment)) <= 600
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT one AS collision_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY one
