WITH requests AS (
    SELECT *,
           nullif(if(data_type IN ('C', 'V', 'P'), data_type,
                     regexp_extract(data_type, '^ *([CVP])( .*)? reload$', 1)), '') AS dataset
    FROM load_requests
),
loads AS (SELECT DISTINCT request_id, dataset, unnest(load_years) AS year FROM requests),
-- A downloaded row is stored from the first load of its year on, and an old row until then.
first_loads AS (SELECT dataset AS kind, year, min(request_id) AS since FROM loads GROUP BY ALL),
new_rows AS (SELECT kind, year(day) AS year FROM parsed)
SELECT request_id,
       CASE WHEN dataset IS NOT NULL THEN 'load'
            WHEN data_type = 'check' THEN 'check'
            WHEN data_type = 'metabase' THEN 'dashboard'
            ELSE 'error' END AS action,
       dataset,
       CASE WHEN dataset IS NOT NULL THEN (
           SELECT count(*) FROM new_rows JOIN loads USING (year)
           WHERE kind = r.dataset AND loads.request_id = r.request_id
       ) END AS rows_loaded,
       CASE WHEN dataset IS NOT NULL THEN (
           SELECT count(*) FROM new_rows JOIN first_loads USING (kind, year)
           WHERE kind = r.dataset AND since <= r.request_id
       ) + (
           SELECT count(*) FROM stored LEFT JOIN first_loads USING (kind, year)
           WHERE kind = r.dataset AND (since IS NULL OR since > r.request_id)
       ) END AS rows_stored
FROM requests AS r
