WITH checked AS (
    SELECT row_number() OVER () AS number, * FROM stored WHERE kind <> 'C'
),
compared AS (
    SELECT number, kind, unique_id, collision_id, own.crash_date, own.crash_time,
           if(bool_or(own.crash_date = crashes.crash_date), 'time', 'date') AS mismatch,
           bool_and(own.year <> year(crashes.crash_date)) AS other_year
    FROM checked AS own JOIN crashes USING (collision_id)
    GROUP BY ALL
    HAVING bool_and(
        own.crash_date <> crashes.crash_date OR own.crash_time IS DISTINCT FROM crashes.crash_time
    )
)
SELECT * EXCLUDE (number) FROM compared
