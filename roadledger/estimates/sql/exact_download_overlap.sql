WITH sightings AS (
    SELECT kind, if(kind = 'C', collision_id, unique_id) AS id, true AS held FROM stored
    UNION ALL SELECT kind, if(kind = 'C', collision_id, unique_id), false FROM downloaded
),
ids AS (
    SELECT kind, bool_or(held) AS is_stored, bool_or(NOT held) AS is_downloaded
    FROM sightings WHERE id IS NOT NULL GROUP BY kind, id
)
SELECT kind, count(*) FILTER (is_stored) AS stored_ids,
       count(*) FILTER (is_downloaded) AS download_ids,
       count(*) FILTER (is_stored AND is_downloaded) AS shared_ids
FROM (VALUES ('C'), ('V'), ('P')) AS kinds(kind) LEFT JOIN ids USING (kind)
GROUP BY kind
