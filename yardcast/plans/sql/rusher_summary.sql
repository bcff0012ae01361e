WITH carries AS (
    SELECT *, avg(yards) OVER (PARTITION BY within_2) AS par
    FROM {{usable_plays}}
    JOIN {{defender_pressure}} USING (game_id, play_id)
    JOIN (
        SELECT game_id, play_id, rusher_id, speed
        FROM {{finite_readings}}
        WHERE player_id = rusher_id
    ) USING (game_id, play_id)
)
SELECT
    rusher_id,
    count(*) AS carries,
    count(DISTINCT game_id) AS games,
    sum(yards)::BIGINT AS total_yards,
    median(yards::DOUBLE) AS median_yards,
    avg(speed) AS mean_speed,
    sum(par) AS par_yards
FROM carries
GROUP BY ALL
