WITH compared AS (
    SELECT collision_id, update_id, received_at, injured, killed,
           row_number() OVER feed = 1 AS is_first,
           CASE WHEN COLUMNS(* EXCLUDE (update_id, received_at))
               IS DISTINCT FROM lag(COLUMNS(* EXCLUDE (update_id, received_at))) OVER (
                   PARTITION BY collision_id ORDER BY received_at, update_id
               )
               THEN alias(COLUMNS(* EXCLUDE (update_id, received_at)))
           END AS 'changed_\0'
    FROM (SELECT DISTINCT * FROM crash_updates WHERE collision_id IS NOT NULL)
    WINDOW feed AS (PARTITION BY collision_id ORDER BY received_at, update_id)
),
described AS (
    SELECT *, if(is_first, NULL, concat_ws(',', *COLUMNS('^changed_'))) AS changes FROM compared
)
SELECT collision_id, (row_number() OVER feed)::INT AS version, update_id,
       received_at AT TIME ZONE 'UTC' AS valid_from,
       (lead(received_at) OVER feed) AT TIME ZONE 'UTC' AS valid_to,
       changes AS changed_columns, injured, killed
FROM described
WHERE is_first OR changes <> ''
WINDOW feed AS (PARTITION BY collision_id ORDER BY received_at, update_id)
