WITH merged AS (
    SELECT * FROM crashes ANTI JOIN winning_updates USING (collision_id)
    UNION ALL BY NAME SELECT * FROM winning_updates
),
touched AS (
    SELECT last_day(crash_date) FROM crashes SEMI JOIN winning_updates USING (collision_id)
    UNION SELECT last_day(crash_date) FROM winning_updates
),
marked AS (
    SELECT *, regexp_extract(crash_time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', 1) AS digits,
           last_day(crash_date) IN (SELECT * FROM touched) AS refreshed
    FROM merged
    WHERE year(crash_date) BETWEEN 2012 AND 2023
)
SELECT year(crash_date)::INT AS year, month(crash_date)::INT AS month,
       try_cast(digits AS INT) AS hour, concat(digits, ':00 - ', digits, ':59') AS time_interval,
       count(*) AS all_amount,
       coalesce(sum(injured), 0)::BIGINT AS injured_am,
       coalesce(sum(killed), 0)::BIGINT AS killed_am,
       refreshed
FROM marked
GROUP BY ALL
