SELECT unique_id, crash_date, if(known_age IS NULL, 'fill', 'test') AS purpose, known_age
FROM (SELECT *, if(age BETWEEN 0 AND 120, age, NULL) AS known_age FROM persons)
WHERE known_age IS NULL OR year(crash_date) >= 2022
