WITH texts AS (
    SELECT row_order, game_id, play_id, unnest([
        {column_name: 'game_clock', raw_text: game_clock, unread: quarter_clock IS NULL},
        {column_name: 'player_height', raw_text: player_height, unread: height_inches IS NULL},
        {column_name: 'player_birth_date', raw_text: player_birth_date, unread: born IS NULL},
        {column_name: 'time_handoff', raw_text: time_handoff, unread: played IS NULL},
        {column_name: 'stadium_type', raw_text: stadium_type, unread: open_air IS NULL},
        {column_name: 'wind_speed', raw_text: wind_speed, unread: wind_mph IS NULL}
    ], recursive := true)
    FROM tracking
    JOIN {{game_situation}} USING (row_order)
    JOIN {{player_profiles}} USING (row_order)
    JOIN {{parsed_dates}} USING (row_order)
    JOIN {{game_conditions}} USING (row_order)
)
SELECT
    column_name,
    raw_text,
    count(*) AS row_count,
    count(DISTINCT (game_id, play_id)) AS plays,
    min(row_order) AS first_row
FROM texts
WHERE unread AND raw_text IS NOT NULL
GROUP BY ALL
