SELECT rule, year, count(*) FILTER (given) AS checked,
       count(*) FILTER (given AND holds IS NOT TRUE) AS failed
FROM stored, LATERAL (VALUES
    ('C', 'casualties', injured IS NOT NULL OR killed IS NOT NULL,
     coalesce(injured, 0) >= 0 AND coalesce(killed, 0) >= 0),
    ('C', 'coordinates', latitude IS NOT NULL OR longitude IS NOT NULL,
     abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)),
    ('V', 'vehicle_year', vhc_year IS NOT NULL, vhc_year BETWEEN 1900 AND year + 1),
    ('V', 'occupants', vhc_occupants IS NOT NULL, vhc_occupants BETWEEN 0 AND 100),
    ('P', 'age', age IS NOT NULL, age BETWEEN 0 AND 120)
) AS rules(of_kind, rule, given, holds)
WHERE kind = of_kind
GROUP BY ALL
