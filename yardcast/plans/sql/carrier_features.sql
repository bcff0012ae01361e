SELECT
    game_id,
    play_id,
    max(if(is_carrier, 100 - x_std, 0)) AS carrier_to_touchdown,
    max(if(is_carrier, yards_from_own_goal - x_std, -200)) AS carrier_to_yard_line,
    max(if(is_carrier, least(160 / 3 - y_std, y_std), 0)) AS carrier_to_sideline,
    max(if(is_carrier, speed, 0)) AS carrier_speed,
    max(if(is_carrier, accel, 0)) AS carrier_accel,
    max(if(is_carrier, dis, 0)) AS carrier_dis,
    max(if(is_carrier, orientation_std, 0)) AS carrier_orientation,
    max(if(is_carrier, dir_std, 0)) AS carrier_dir,
    max(if(is_carrier, height_inches, 0))::DOUBLE AS carrier_height,
    max(if(is_carrier, player_weight, 0))::DOUBLE AS carrier_weight,
    max(if(is_carrier, age, 0)) AS carrier_age,
    max(if(is_carrier, displacement_1 * sin(dir_std), -200)) AS carrier_forward_1,
    max(if(is_carrier, displacement_2 * sin(dir_std), -200)) AS carrier_forward_2,
    max(if(is_carrier, displacement_3 * sin(dir_std), -200)) AS carrier_forward_3,
    max(if(is_carrier, pos_cb_wr_te, 0)) AS carrier_cb_wr_te,
    max(if(is_carrier, pos_qb_dt_de, 0)) AS carrier_qb_dt_de,
    max(if(is_carrier, pos_fb, 0)) AS carrier_fb,
    max(if(is_carrier, pos_hb_rb, 0)) AS carrier_hb_rb
FROM {{standard_rows}}
JOIN {{game_situation}} USING (row_order)
JOIN {{player_profiles}} USING (row_order)
JOIN {{projected_positions}} USING (row_order)
GROUP BY game_id, play_id
