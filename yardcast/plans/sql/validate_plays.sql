WITH plays AS (
    SELECT
        game_id,
        play_id,
        count(*) AS row_count,
        count(DISTINCT player_id) AS player_count,
        count(*) FILTER (is_carrier) AS carrier_rows,
        count(*) FILTER (on_offense) AS offense_rows,
        max(yards) AS yards
    FROM tracking
    JOIN {{player_roles}} USING (row_order)
    GROUP BY game_id, play_id
)
SELECT
    *,
    count(*) OVER (PARTITION BY play_id) > 1 AS shared_play_id,
    CASE
        WHEN carrier_rows = 0 THEN 'no_carrier'
        WHEN carrier_rows > 1 THEN 'many_carriers'
        WHEN yards IS NULL THEN 'no_label'
        WHEN yards NOT BETWEEN -99 AND 99 THEN 'label_out_of_range'
        ELSE 'ok'
    END AS verdict
FROM plays
