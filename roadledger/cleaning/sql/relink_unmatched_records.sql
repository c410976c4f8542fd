WITH details AS (SELECT *, row_number() OVER () AS row_id FROM stored WHERE kind != 'C'),
catch_alls AS (
    SELECT kind, collision_id FROM details WHERE collision_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT crash_date) > 30
),
unmatched AS MATERIALIZED (
    FROM details d
    WHERE collision_id IS NULL
       OR EXISTS (FROM catch_alls a WHERE a.kind = d.kind AND a.collision_id = d.collision_id)
),
fitting AS (
    SELECT u.row_id, u.kind, c.collision_id
    FROM unmatched u JOIN crashes c ON u.crash_date = c.crash_date AND u.crash_time = c.crash_time
    WHERE regexp_full_match(u.crash_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND CASE u.person_inj WHEN 'Injured' THEN c.injured > 0 WHEN 'Killed' THEN c.killed > 0 ELSE true END
      AND (coalesce(trim(u.vhc_type, ' '), '') = '' OR list_contains(
              [lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g'))
               FOR name IN [c.vhc_1_code, c.vhc_2_code, c.vhc_3_code, c.vhc_4_code]],
              lower(regexp_replace(trim(u.vhc_type, ' '), ' +', ' ', 'g'))))
),
counted AS (
    SELECT row_id, count(DISTINCT collision_id) AS found, min(collision_id) AS first_id
    FROM fitting ANTI JOIN catch_alls USING (kind, collision_id)
    GROUP BY ALL
)
SELECT kind, unique_id, collision_id, crash_date, coalesce(found, 0) AS candidates,
       CASE found WHEN 1 THEN first_id END AS linked_id
FROM unmatched LEFT JOIN counted USING (row_id)
