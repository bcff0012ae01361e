SELECT
    row_order,
    if(field_position = possession_team, yard_line, 100 - yard_line) AS yards_from_own_goal,
    100 - yards_from_own_goal AS yards_to_touchdown,
    CASE WHEN regexp_full_match(game_clock[1:2] || game_clock[4:5], '[0-9]{4}')
        THEN 60 * try_cast(game_clock[1:2] AS INT) + try_cast(game_clock[4:5] AS INT)
    END AS quarter_clock,
    900 * quarter_no - quarter_clock - if(quarter_no = 5, 300, 0) AS game_time,
    if(offense_side = 'home', 1, 0) AS is_home,
    if(is_home = 1, home_score_before_play, visitor_score_before_play) AS offense_score,
    (home_score_before_play - visitor_score_before_play) * if(is_home = 1, 1, -1) AS offense_lead,
    if(quarter_no = 1, 1, 0) AS quarter_1,
    if(quarter_no = 2, 1, 0) AS quarter_2,
    if(quarter_no = 3, 1, 0) AS quarter_3,
    if(quarter_no = 4, 1, 0) AS quarter_4,
    if(quarter_no = 5, 1, 0) AS quarter_5,
    if(down = 1, 1, 0) AS down_1,
    if(down = 2, 1, 0) AS down_2,
    if(down = 3, 1, 0) AS down_3,
    if(down = 4, 1, 0) AS down_4
FROM tracking
JOIN {{player_roles}} USING (row_order)
