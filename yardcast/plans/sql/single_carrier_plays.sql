-- The plays with exactly one carrier row, and their labels.
SELECT game_id, play_id, max(yards) AS yards
FROM tracking
GROUP BY ALL
HAVING count(*) FILTER (player_id = rusher_id) = 1
