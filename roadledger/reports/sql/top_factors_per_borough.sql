WITH sized AS (SELECT *, count(*) OVER (PARTITION BY borough, year) AS whole FROM tidy_crashes),
counted AS (
    SELECT borough, year, factor, whole, count(*) AS crash_count,
           coalesce(sum(injured), 0)::BIGINT AS injured
    FROM (SELECT *, unnest(list_distinct([*COLUMNS('^contr_f')])) AS factor FROM sized)
    WHERE factor <> 'unspecified'
    GROUP BY ALL
)
SELECT borough, year,
       (row_number() OVER (
           PARTITION BY borough, year ORDER BY crash_count DESC, factor
       ))::INT AS place,
       factor, crash_count, injured, crash_count / whole AS share
FROM counted
QUALIFY place <= 5
