SELECT collision_id,
       injured AS reported_injured,
       count(DISTINCT unique_id) FILTER (person_inj = 'Injured') AS listed_injured,
       killed AS reported_killed,
       count(DISTINCT unique_id) FILTER (person_inj = 'Killed') AS listed_killed
FROM crash_figures JOIN persons USING (collision_id)
GROUP BY ALL
HAVING injured <> listed_injured OR killed <> listed_killed
