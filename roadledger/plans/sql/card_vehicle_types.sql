SELECT CASE lower(vhc_1_code)
           WHEN 'passenger vehicle' THEN 'Passenger Vehicle'
           WHEN 'station wagon/sport utility vehicle' THEN 'SUV/Station Wagon'
           ELSE 'Other'
       END AS vehicle_category,
       count(*) AS amount
FROM reported_crashes
WHERE vhc_1_code IS NOT NULL
GROUP BY ALL
