SELECT contr_f_vhc_1 AS contributing_factor, count(*) AS amount
FROM reported_crashes
WHERE contr_f_vhc_1 IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 10
