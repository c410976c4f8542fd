SELECT spelling, count(*) AS mentions
FROM (SELECT unnest([on_street_name, cross_street_name]) AS spelling FROM crashes)
WHERE trim(spelling, ' ') <> ''
GROUP BY spelling
