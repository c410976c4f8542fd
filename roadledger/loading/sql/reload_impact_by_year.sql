SELECT kind, year, count(*) FILTER (held) AS stored_rows,
       count(*) FILTER (NOT held) AS download_rows,
       CASE WHEN download_rows = 0 THEN 'emptied'
            WHEN stored_rows = 0 THEN 'filled'
            WHEN download_rows < stored_rows THEN 'shrunk'
            ELSE 'replaced' END AS effect
FROM (
    SELECT kind, year, true AS held FROM stored
    UNION ALL SELECT kind, year(day)::INT, false FROM parsed
)
WHERE year BETWEEN 2012 AND 2023
GROUP BY kind, year
