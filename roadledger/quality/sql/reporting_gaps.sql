WITH calendar AS (
    SELECT kind, DATE '2012-01-01' + unnest(range(4383))::INT AS crash_date
    FROM (VALUES ('C'), ('V'), ('P')) AS kinds(kind)
),
daily AS (
    SELECT kind, crash_date, count(year) AS n
    FROM calendar LEFT JOIN stored USING (kind, crash_date)
    GROUP BY ALL
),
marked AS (SELECT *, n = 0 OR n * 43830 < sum(n) OVER (PARTITION BY kind) AS thin FROM daily),
numbered AS (
    SELECT *, count(*) FILTER (NOT thin) OVER (PARTITION BY kind ORDER BY crash_date) AS run
    FROM marked
)
SELECT kind, min(crash_date) AS first_day, max(crash_date) AS last_day,
       count(*)::INT AS day_count, sum(n)::BIGINT AS row_count
FROM numbered
WHERE thin
GROUP BY kind, run
HAVING count(*) >= 3
