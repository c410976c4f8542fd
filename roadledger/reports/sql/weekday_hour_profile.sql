WITH timed AS (
    SELECT borough, (isodow(moment) - 1) * 24 + hour(moment) AS slot, harmful
    FROM tidy_crashes WHERE moment IS NOT NULL
),
week AS (
    SELECT borough, unnest(range(168)) AS slot, whole
    FROM (SELECT borough, count(*) AS whole FROM timed GROUP BY borough)
),
counted AS (
    SELECT week.*, count(harmful) AS crash_count, count(*) FILTER (harmful) AS injury_crashes
    FROM week
    LEFT JOIN timed ON timed.slot = week.slot AND timed.borough IS NOT DISTINCT FROM week.borough
    GROUP BY ALL
)
SELECT borough, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour, crash_count,
       injury_crashes, injury_crashes / nullif(crash_count, 0) AS injury_rate,
       crash_count / whole AS week_share
FROM counted
