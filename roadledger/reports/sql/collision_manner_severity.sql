WITH struck AS (
    SELECT collision_id, unique_id,
           min(CASE WHEN vhc_dmg ILIKE '%front%' THEN 'front'
                    WHEN vhc_dmg ILIKE '%rear%' OR vhc_dmg ILIKE '%back%' THEN 'rear'
                    WHEN regexp_matches(lower(vhc_dmg), '\bside\b') THEN 'side' END) AS part
    FROM vehicles
    GROUP BY ALL
),
two_vehicles AS (
    SELECT collision_id, string_agg(part, ' ' ORDER BY part) AS parts
    FROM struck GROUP BY collision_id HAVING count(*) = 2
)
SELECT year(crash_date)::INT AS year,
       CASE parts WHEN 'front front' THEN 'head-on' WHEN 'front rear' THEN 'rear-end'
                  WHEN 'front side' THEN 'angle' WHEN 'side side' THEN 'sideswipe'
                  WHEN 'rear rear' THEN 'reversing' WHEN 'rear side' THEN 'reversing'
                  ELSE 'unknown' END AS manner,
       count(*) AS crash_count,
       count(*) FILTER (injured > 0 OR killed > 0) AS harmful_crashes,
       avg((injured > 0 OR killed > 0)::INT) AS harm_rate
FROM two_vehicles JOIN crash_figures USING (collision_id)
GROUP BY ALL
