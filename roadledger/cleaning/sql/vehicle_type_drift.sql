WITH shares AS (
    SELECT year, vhc_type, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM tidy_vehicles
    WHERE vhc_type IS NOT NULL
    GROUP BY year, vhc_type
),
earlier AS (SELECT year + 1 AS year, vhc_type, share AS old_share FROM shares)
SELECT year, count(share) AS labels,
       count(*) - count(old_share) AS new_labels, count(*) - count(share) AS gone_labels,
       sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2 AS drift
FROM shares FULL JOIN earlier USING (year, vhc_type)
GROUP BY year
HAVING count(share) > 0 AND count(old_share) > 0
