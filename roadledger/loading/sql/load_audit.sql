SELECT kind, count(raw) AS rows_read,
       count(raw) FILTER (day IS NULL) AS bad_date,
       count(*) FILTER (NOT kept) AS out_of_range,
       count(*) FILTER (kept) AS loaded,
       count(*) FILTER (kept AND clock IS NULL) AS bad_time,
       count(*) FILTER (kept AND list_count(wholes) < list_count(texts)) AS bad_int
FROM (VALUES ('C'), ('V'), ('P')) AS kinds(kind)
LEFT JOIN (
    SELECT *, year(day) BETWEEN 2012 AND 2023 AS kept,
           [number_of_persons_injured, number_of_persons_killed,
            vehicle_year, vehicle_occupants, person_age] AS texts,
           [try_cast(round_even(number, 0) AS INT) FOR number IN [
               number_of_persons_injured_number, number_of_persons_killed_number,
               vehicle_year_number, vehicle_occupants_number, person_age_number
           ]] AS wholes
    FROM parsed
) USING (kind)
GROUP BY kind
