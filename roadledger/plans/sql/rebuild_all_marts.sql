WITH mart_rows(mart, controlled) AS (
    SELECT 'dataset_overview', count(DISTINCT collision_id) FROM reported_crashes GROUP BY year
    UNION ALL
    SELECT 'crashes_per_hour', count(*)
    FROM tidy_crashes WHERE year BETWEEN 2012 AND 2023 GROUP BY year, month, hour(moment)
    UNION ALL
    SELECT 'sum_all', count(*)
    FROM reported_crashes GROUP BY year, injured, borough, vhc_1_code, contr_f_vhc_1
    UNION ALL (
        SELECT 'dangerous_intersections', count(*)
        FROM reported_crashes WHERE COLUMNS('itude|street') IS NOT NULL
        GROUP BY on_street_name, cross_street_name ORDER BY 2 DESC LIMIT 10
    )
    UNION ALL
    SELECT unnest(['dataset_overview', 'crashes_per_hour', 'sum_all', 'dangerous_intersections']),
           NULL
)
SELECT mart, count(controlled) AS row_count, coalesce(sum(controlled), 0)::BIGINT AS control_total
FROM mart_rows
GROUP BY mart
