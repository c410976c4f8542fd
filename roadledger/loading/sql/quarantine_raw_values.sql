WITH kept AS (SELECT * FROM parsed WHERE year(day) BETWEEN 2012 AND 2023)
SELECT kind, collision_id, unique_id, 'crash_date' AS column_name, raw.crash_date AS raw_value,
       if(day IS NULL, 'bad_date', 'out_of_range') AS reason, true AS row_dropped
FROM parsed
WHERE day IS NULL OR year(day) NOT BETWEEN 2012 AND 2023
UNION ALL
SELECT kind, collision_id, unique_id, 'crash_time', crash_time, 'bad_time', false
FROM kept
WHERE crash_time IS NOT NULL AND clock IS NULL
UNION ALL
SELECT kind, collision_id, unique_id, name, given, 'bad_number', false
FROM kept, LATERAL (VALUES
    ('latitude', latitude, latitude_number),
    ('longitude', longitude, longitude_number),
    ('number_of_persons_injured', number_of_persons_injured, number_of_persons_injured_number),
    ('number_of_persons_killed', number_of_persons_killed, number_of_persons_killed_number),
    ('vehicle_year', vehicle_year, vehicle_year_number),
    ('vehicle_occupants', vehicle_occupants, vehicle_occupants_number),
    ('person_age', person_age, person_age_number)
) AS numbers(name, given, number)
WHERE given IS NOT NULL
  AND if(name LIKE '%itude', number, try_cast(round_even(number, 0) AS INT)) IS NULL
