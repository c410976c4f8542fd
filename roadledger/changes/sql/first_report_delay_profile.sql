WITH first_reports AS (
    SELECT nullif(lower(regexp_replace(trim(borough, ' '), ' +', ' ', 'g')), '') AS borough,
           ((received_at AT TIME ZONE 'UTC')::DATE - crash_date)::INT AS delay_days
    FROM crash_updates ANTI JOIN crashes USING (collision_id)
    WHERE collision_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY received_at, update_id) = 1
)
SELECT borough, delay_days, count(*) AS crash_count,
       sum(count(*)) OVER (PARTITION BY borough ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY borough) AS reported_share
FROM first_reports
GROUP BY borough, delay_days
