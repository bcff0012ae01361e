SELECT
    line_id AS row_order,
    longs[1] AS game_id,
    longs[2] AS play_id,
    longs[3] AS player_id,
    longs[4] AS rusher_id,
    ints[5] AS season,
    texts[6] AS team,
    reals[7] AS x,
    reals[8] AS y,
    reals[9] AS speed,
    reals[10] AS accel,
    reals[11] AS dis,
    reals[12] AS orientation,
    reals[13] AS dir,
    texts[14] AS play_direction,
    texts[15] AS home_team_abbr,
    texts[16] AS visitor_team_abbr,
    texts[17] AS possession_team,
    texts[18] AS field_position,
    ints[19] AS yard_line,
    ints[20] AS quarter_no,
    ints[21] AS down,
    ints[22] AS distance,
    texts[23] AS game_clock,
    ints[24] AS home_score_before_play,
    ints[25] AS visitor_score_before_play,
    texts[26] AS time_handoff,
    texts[27] AS player_birth_date,
    texts[28] AS player_height,
    ints[29] AS player_weight,
    ints[30] AS jersey_number,
    texts[31] AS player_position,
    texts[32] AS turf,
    texts[33] AS game_weather,
    texts[34] AS stadium_type,
    texts[35] AS wind_speed,
    reals[36] AS temperature,
    reals[37] AS humidity,
    ints[38] AS yards
FROM {{csv_fields}}
WHERE outcome = 'accepted'
