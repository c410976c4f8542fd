SELECT *, (injured + killed) / occupants AS harm_rate,
       (injured + killed) / occupants / nullif(
           (sum(injured + killed) OVER () - injured - killed)
           / nullif(sum(occupants) OVER () - occupants, 0),
           0
       ) AS relative_risk
FROM (
    SELECT safety_equip, ejection, count(*) AS occupants,
           count(*) FILTER (person_inj = 'Injured') AS injured,
           count(*) FILTER (person_inj = 'Killed') AS killed
    FROM persons
    WHERE person_type = 'Occupant'
    GROUP BY ALL
)
