SELECT file_id, first(file_id) OVER (content ORDER BY landed_at, file_id) AS original_id,
       count(*) OVER content AS deliveries
FROM landed_files
WHERE body <> ''
WINDOW content AS (PARTITION BY coalesce(kind, ''), body)
QUALIFY file_id <> original_id
