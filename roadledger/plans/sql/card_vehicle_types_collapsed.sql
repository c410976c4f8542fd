SELECT label, count(*) AS amount
FROM (
    SELECT if(
        20 * count(*) OVER (PARTITION BY vhc_1_code) < count(*) OVER (), 'Other', vhc_1_code
    ) AS label
    FROM reported_crashes
    WHERE vhc_1_code IS NOT NULL
)
GROUP BY label
