SELECT kind, if(kind = 'C', collision_id, unique_id) AS record_id, count(*) AS row_count,
       count(DISTINCT stored) AS versions, min(year) AS first_year, max(year) AS last_year
FROM stored
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
