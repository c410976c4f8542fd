SELECT *, format('{:>11}{:>11}{:>11}{:>11}', coalesce(year::VARCHAR, 'total'),
                 format('{:,}', Crashes), format('{:,}', Vehicles), format('{:,}', Person)) AS line
FROM (
    SELECT calendar.year::INT AS year,
           count(*) FILTER (kind = 'C') AS Crashes,
           count(*) FILTER (kind = 'V') AS Vehicles,
           count(*) FILTER (kind = 'P') AS Person
    FROM range(2012, 2024) AS calendar(year)
    LEFT JOIN stored ON stored.year = calendar.year
    GROUP BY ROLLUP (calendar.year)
)
