WITH tracking AS (
    SELECT DISTINCT ON (row_order) *, NULL::INT AS yards
    FROM player_feed
    WHERE epoch_us(arrived_at) - epoch_us(sent_at) <= 10 * 60 * 1000000
)
SELECT * EXCLUDE (yards)
FROM (SELECT game_id, play_id, count(*) AS row_count FROM tracking GROUP BY ALL)
JOIN {{play_features}} USING (game_id, play_id)
