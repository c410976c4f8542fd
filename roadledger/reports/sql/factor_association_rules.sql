WITH RECURSIVE baskets AS (
    SELECT harmful, list_distinct(list_concat(
        ['type=' || name FOR name IN [vhc_1_code, vhc_2_code, vhc_3_code, vhc_4_code]],
        ['factor=' || nullif(name, 'unspecified')
         FOR name IN [contr_f_vhc_1, contr_f_vhc_2, contr_f_vhc_3, contr_f_vhc_4]]
    )) AS items
    FROM tidy_crashes
),
subsets AS (
    SELECT harmful, items, [item] AS chosen FROM baskets, unnest(items) AS listed(item)
    UNION ALL
    SELECT harmful, items, list_append(chosen, item)
    FROM subsets, unnest(items) AS listed(item)
    WHERE item > chosen[-1]
)
SELECT array_to_string(chosen, ' & ') AS item_set, count(*) AS support,
       count(*) FILTER (harmful) AS harmful, avg(harmful::INT) AS confidence,
       avg(harmful::INT) / (SELECT nullif(avg(b.harmful::INT), 0) FROM baskets AS b) AS lift
FROM subsets
GROUP BY chosen
HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(*) FROM baskets)
