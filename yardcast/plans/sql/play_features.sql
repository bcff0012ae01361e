WITH situations AS (
    SELECT game_id, play_id, max(COLUMNS(* EXCLUDE (game_id, play_id, row_order)))
    FROM (
        SELECT row_order, game_id, play_id, distance, temperature, humidity, yards
        FROM {{finite_readings}}
    )
    JOIN {{game_situation}} USING (row_order)
    JOIN {{game_conditions}} USING (row_order)
    GROUP BY game_id, play_id
), plays AS (
    SELECT * FROM situations JOIN {{carrier_features}} USING (game_id, play_id)
), scaled AS (
    SELECT
        game_id,
        play_id,
        quarter_clock / 900 AS quarter_clock,
        game_time / 4200 AS game_time,
        yards_to_touchdown::DOUBLE AS yards_to_touchdown,
        carrier_to_touchdown,
        (carrier_to_yard_line + 1) / 15 AS carrier_to_yard_line,
        carrier_to_sideline / (160 / 3 / 2) AS carrier_to_sideline,
        (distance - 1) / 40 AS distance,
        temperature / 100 AS temperature,
        humidity / 100 AS humidity,
        wind_mph / 25 AS wind_mph,
        offense_score / 60 AS offense_score,
        offense_lead / 60 AS offense_lead,
        carrier_speed / 10 AS carrier_speed,
        carrier_accel / 15 AS carrier_accel,
        carrier_dis / 1.5 AS carrier_dis,
        carrier_orientation / 360 AS carrier_orientation,
        (carrier_dir - 1) / 360 AS carrier_dir,
        (carrier_height - 60) / 85 AS carrier_height,
        (carrier_weight - 150) / 400 AS carrier_weight,
        (carrier_age - 18) / 45 AS carrier_age,
        carrier_forward_1,
        carrier_forward_2,
        carrier_forward_3
    FROM plays
), rounded AS (
    SELECT game_id, play_id,
        coalesce(round_even(COLUMNS(* EXCLUDE (game_id, play_id)) * 100, 0) / 100 + 0, 0)
    FROM scaled
)
SELECT
    rounded.*,
    carrier_cb_wr_te, carrier_qb_dt_de, carrier_fb, carrier_hb_rb, is_home,
    quarter_1, quarter_2, quarter_3, quarter_4, quarter_5, down_1, down_2, down_3, down_4,
    grass, precipitation, coalesce(open_air, 0) AS open_air,
    within_1, within_2, in_lane, coalesce(nearest_gap, 0) AS nearest_gap,
    yards
FROM rounded
JOIN plays USING (game_id, play_id)
JOIN {{defender_pressure}} USING (game_id, play_id)
