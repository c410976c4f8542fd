WITH placed AS (
    SELECT street_a, street_b, year, unnest(range(2013, 2024))::INT AS change_year
    FROM tidy_crashes WHERE street_a IS NOT NULL AND year BETWEEN 2012 AND 2023
),
city AS (SELECT change_year, avg((year < change_year)::INT) AS p FROM placed GROUP BY ALL),
splits AS (
    SELECT street_a, street_b, change_year, count(*) AS n,
           count(*) FILTER (year < change_year) AS b, count(*) FILTER (year >= change_year) AS a
    FROM placed GROUP BY ALL
)
SELECT street_a, street_b, change_year, b AS crashes_before, a AS crashes_since,
       a * p / nullif(b * (1 - p), 0) AS rate_ratio,
       2 * (if(b = 0, 0, b * ln(b / (n * p))) + if(a = 0, 0, a * ln(a / (n * (1 - p))))) AS evidence
FROM splits JOIN city USING (change_year)
WHERE n >= 12 AND p > 0 AND p < 1
QUALIFY evidence >= 15 AND row_number() OVER (
    PARTITION BY street_a, street_b ORDER BY evidence DESC, change_year
) = 1
