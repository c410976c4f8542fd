SELECT year, count(DISTINCT collision_id) AS crashes_with_persons_am,
       count(collision_id) AS total_person_am,
       count(*) - count(age) AS no_age_data,
       count(*) - count(nullif(sex, 'U')) AS no_sex_data
FROM stored
WHERE kind = 'P' AND year BETWEEN 2012 AND 2023
GROUP BY year
