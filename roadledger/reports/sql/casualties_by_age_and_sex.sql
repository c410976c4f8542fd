SELECT year(crash_date)::INT AS year, person_type,
       CASE WHEN age BETWEEN 0 AND 120 THEN least(age // 10 * 10, 80) END AS age_band,
       count(*) FILTER (sex = 'M') AS male, count(*) FILTER (sex = 'F') AS female,
       count(*) - count(*) FILTER (sex IN ('M', 'F')) AS unknown_sex,
       count(*) FILTER (person_inj = 'Killed') AS killed
FROM persons
WHERE person_inj IN ('Injured', 'Killed')
GROUP BY ALL
