-- The terms that the cross-check statements share, as common table expressions.
WITH stored AS (
    SELECT *, year(crash_date)::INT AS year
    FROM (
        SELECT 'C' AS kind, * FROM crashes
        UNION ALL BY NAME SELECT 'V' AS kind, * FROM vehicles
        UNION ALL BY NAME SELECT 'P' AS kind, * FROM persons
    )
),
downloaded AS (
    SELECT 'C' AS kind, * FROM raw_crashes
    UNION ALL BY NAME SELECT 'V' AS kind, * FROM raw_vehicles
    UNION ALL BY NAME SELECT 'P' AS kind, * FROM raw_persons
),
-- Downloaded rows without null markers. The untouched row stays in `raw`.
unmarked AS (
    SELECT kind, collision_id, unique_id, downloaded AS raw,
           CASE WHEN COLUMNS(* EXCLUDE (kind, collision_id, unique_id)) NOT IN (
               '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
               '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN COLUMNS(* EXCLUDE (kind, collision_id, unique_id)) END
    FROM downloaded
),
-- Adds `day`, `clock`, and `<column>_number` for every numeric column.
parsed AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(crash_date, ' *\d\d?/\d\d?/\d{4} *')
                   THEN try_strptime(trim(crash_date), '%m/%d/%Y')
               WHEN regexp_full_match(
                   crash_date, ' *\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?)? *'
               ) THEN try_strptime(trim(crash_date)[:10], '%Y-%m-%d')
           END::DATE AS day,
           CASE WHEN regexp_full_match(crash_time, '([01]?\d|2[0-3]):[0-5]?\d')
               THEN strftime(try_strptime(crash_time, '%H:%M'), '%H:%M:%S')
           END AS clock,
           CASE WHEN regexp_full_match(
               COLUMNS('^(number_of_.*|l.*itude|vehicle_year|vehicle_occupants|person_age)$'),
               ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
           ) THEN nullif(nullif(try_cast(
               COLUMNS('^(number_of_.*|l.*itude|vehicle_year|vehicle_occupants|person_age)$')
           AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) END AS '\1_number'
    FROM unmarked
),
-- The downloaded crashes that have a date, as a load stores them.
typed_crashes AS (
    SELECT collision_id, day AS crash_date, clock AS crash_time, borough,
           try_cast(round_even(number_of_persons_injured_number, 0) AS INT) AS injured,
           try_cast(round_even(number_of_persons_killed_number, 0) AS INT) AS killed,
           vehicle_type_code_1 AS vhc_1_code, contributing_factor_vehicle_1 AS contr_f_vhc_1,
           vehicle_type_code_2 AS vhc_2_code, contributing_factor_vehicle_2 AS contr_f_vhc_2,
           vehicle_type_code_3 AS vhc_3_code, contributing_factor_vehicle_3 AS contr_f_vhc_3,
           vehicle_type_code_4 AS vhc_4_code, contributing_factor_vehicle_4 AS contr_f_vhc_4,
           latitude_number AS latitude, longitude_number AS longitude,
           on_street_name, cross_street_name
    FROM parsed
    WHERE kind = 'C' AND day IS NOT NULL
),
-- Crashes with tidied text, their calendar positions and their intersection.
tidy_crashes AS (
    SELECT *, year(crash_date)::INT AS year, month(crash_date)::INT AS month,
           CASE WHEN regexp_full_match(crash_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               THEN crash_date + try_cast(crash_time AS TIME)
           END AS moment,
           coalesce(
               abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0),
               false
           ) AS located,
           coalesce(injured > 0 OR killed > 0, false) AS harmful,
           CASE WHEN on_street_name <> cross_street_name
               THEN least(on_street_name, cross_street_name) END AS street_a,
           CASE WHEN on_street_name <> cross_street_name
               THEN greatest(on_street_name, cross_street_name) END AS street_b
    FROM (
        SELECT collision_id, crash_date, crash_time, injured, killed, latitude, longitude,
               nullif(lower(regexp_replace(
                   trim(COLUMNS('borough|vhc|street'), ' '), ' +', ' ', 'g'
               )), '')
        FROM crashes
    )
),
tidy_vehicles AS (
    SELECT * REPLACE (
               nullif(lower(regexp_replace(trim(vhc_type, ' '), ' +', ' ', 'g')), '') AS vhc_type
           ),
           year(crash_date)::INT AS year
    FROM vehicles
),
crash_figures AS (
    SELECT collision_id, max(crash_date) AS crash_date,
           max(coalesce(injured, 0)) AS injured, max(coalesce(killed, 0)) AS killed
    FROM crashes
    WHERE collision_id IS NOT NULL
    GROUP BY ALL
),
winning_updates AS (
    SELECT *
    FROM crash_updates
    WHERE collision_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY collision_id ORDER BY received_at DESC, update_id DESC
    ) = 1
),
reported_crashes AS (
    SELECT * FROM stored WHERE kind = 'C' AND year BETWEEN 2012 AND 2023
)
