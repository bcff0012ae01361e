SELECT
    row_order,
    CASE WHEN regexp_full_match(player_height, '(?s)[0-9].[0-9][0-9]?')
        THEN 12 * try_cast(player_height[1] AS INT) + try_cast(player_height[3:] AS INT)
    END AS height_inches,
    (played - born) / 365 AS age,
    if(jersey_number BETWEEN 1 AND 19, 1, 0) AS jersey_qb,
    if(jersey_number BETWEEN 20 AND 49, 1, 0) AS jersey_rb,
    if(jersey_number BETWEEN 10 AND 19 OR jersey_number BETWEEN 80 AND 89, 1, 0) AS jersey_wr,
    if(jersey_number BETWEEN 40 AND 49 OR jersey_number BETWEEN 80 AND 89, 1, 0) AS jersey_te,
    if(jersey_number BETWEEN 50 AND 79 OR jersey_number BETWEEN 90 AND 99, 1, 0) AS jersey_dl,
    if(jersey_number BETWEEN 40 AND 59 OR jersey_number BETWEEN 90 AND 99, 1, 0) AS jersey_lb,
    if(player_position IN ('CB', 'WR', 'TE'), 1, 0) AS pos_cb_wr_te,
    if(player_position IN ('QB', 'DT', 'DE'), 1, 0) AS pos_qb_dt_de,
    if(player_position = 'FB', 1, 0) AS pos_fb,
    if(player_position IN ('HB', 'RB'), 1, 0) AS pos_hb_rb
FROM tracking
JOIN {{parsed_dates}} USING (row_order)
