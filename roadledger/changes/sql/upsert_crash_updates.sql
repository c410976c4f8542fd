SELECT *, year(crash_date)::INT AS year FROM crashes ANTI JOIN winning_updates USING (collision_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at), year(crash_date)::INT AS year FROM winning_updates
