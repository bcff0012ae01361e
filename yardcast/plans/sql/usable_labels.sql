-- The labels that a forecast can be scored against.
SELECT game_id, play_id, max(yards) AS yards, max(season) AS season, max(down) AS down
FROM tracking
GROUP BY ALL
HAVING max(yards) BETWEEN -99 AND 99
