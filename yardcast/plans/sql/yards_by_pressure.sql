SELECT within_2, count(*) AS plays, sum(yards)::BIGINT AS total_yards, avg(yards) AS mean_yards,
    count(*) FILTER (yards <= 0) AS stopped
FROM {{usable_labels}}
JOIN {{defender_pressure}} USING (game_id, play_id)
GROUP BY ALL
