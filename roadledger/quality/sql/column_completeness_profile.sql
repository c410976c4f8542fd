WITH texts AS (
    SELECT kind, year, COLUMNS(* EXCLUDE (kind, year, crash_date))::VARCHAR FROM stored
),
cells AS (
    SELECT * REPLACE (if(column_name LIKE '%itude' AND cell = '-0.0', '0.0', cell) AS cell)
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (kind, year))))
),
own_columns AS (
    SELECT 'C' AS kind, column_name FROM (DESCRIBE crashes)
    UNION ALL SELECT 'V', column_name FROM (DESCRIBE vehicles)
    UNION ALL SELECT 'P', column_name FROM (DESCRIBE persons)
)
SELECT kind, year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
       count(DISTINCT cell) AS distinct_count
FROM cells JOIN own_columns USING (kind, column_name)
GROUP BY ALL
