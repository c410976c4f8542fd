WITH one_sided AS (
    (SELECT * FROM typed_crashes EXCEPT SELECT * FROM crashes)
    UNION ALL
    (SELECT * FROM crashes EXCEPT SELECT * FROM typed_crashes)
)
SELECT collision_id,
       CASE WHEN stored_rows IS NULL THEN 'new'
            WHEN collision_id IN (SELECT collision_id FROM one_sided) THEN 'changed'
            ELSE 'unchanged' END AS status,
       download_rows, coalesce(stored_rows, 0) AS stored_rows
FROM (SELECT collision_id, count(*) AS download_rows FROM typed_crashes GROUP BY ALL)
LEFT JOIN (SELECT collision_id, count(*) AS stored_rows FROM crashes GROUP BY ALL)
    USING (collision_id)
WHERE collision_id IS NOT NULL
