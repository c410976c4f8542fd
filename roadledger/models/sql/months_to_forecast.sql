SELECT borough, number::INT AS month,
       count(*) FILTER (year = 2023 AND month = number) AS actual,
       count(*) FILTER (year = 2022 AND month = number) AS same_month_2022
FROM (SELECT *, unnest(range(1, 13)) AS number FROM tidy_crashes)
GROUP BY borough, number
HAVING bool_or(year BETWEEN 2012 AND 2022)
