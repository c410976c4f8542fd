WITH staged AS (
    SELECT 'before' AS stage, * FROM stored
    UNION ALL BY NAME SELECT 'after' AS stage, * FROM stored WHERE kind != 'C'
    UNION ALL BY NAME
    SELECT 'after' AS stage, 'C' AS kind, *, year(crash_date) AS year
    FROM (FROM crashes ANTI JOIN winning_updates USING (collision_id) UNION ALL BY NAME FROM winning_updates)
),
shown AS (FROM staged WHERE kind = 'C' AND year BETWEEN 2012 AND 2023),
yearly AS (
    SELECT stage, count(DISTINCT collision_id) FILTER (kind = 'C') AS c,
           count(collision_id) FILTER (kind = 'V') AS v, count(collision_id) FILTER (kind = 'P') AS p
    FROM staged SEMI JOIN shown USING (stage, year)
    GROUP BY stage, year
),
listed AS (
    SELECT stage, 'totals' AS card, unnest(['Total Crashes', 'Total Vehicles', 'Total Persons']) AS label,
           unnest([sum(c), sum(v), sum(p)])::BIGINT AS amount, NULL::BIGINT AS injured
    FROM (VALUES ('before'), ('after')) stages(stage) LEFT JOIN yearly USING (stage)
    GROUP BY stage
    UNION ALL
    SELECT stage, 'vehicle_types',
           CASE lower(vhc_1_code)
               WHEN 'passenger vehicle' THEN 'Passenger Vehicle'
               WHEN 'station wagon/sport utility vehicle' THEN 'SUV/Station Wagon'
               ELSE 'Other'
           END,
           count(*), NULL
    FROM shown WHERE vhc_1_code IS NOT NULL GROUP BY 1, 3
    UNION ALL
    SELECT stage, 'top_factors', contr_f_vhc_1, count(*), NULL
    FROM shown WHERE contr_f_vhc_1 IS NOT NULL GROUP BY 1, 3
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, contr_f_vhc_1) <= 10
    UNION ALL
    SELECT stage, 'by_month', strftime(crash_date, '%Y-%m'), count(*), coalesce(sum(injured), 0)::BIGINT
    FROM shown WHERE year BETWEEN 2016 AND 2022 GROUP BY 1, 3
)
SELECT card, label,
       max(amount) FILTER (stage = 'before') AS amount_before,
       max(amount) FILTER (stage = 'after') AS amount_after,
       max(injured) FILTER (stage = 'before') AS injured_before,
       max(injured) FILTER (stage = 'after') AS injured_after
FROM listed
GROUP BY ALL
