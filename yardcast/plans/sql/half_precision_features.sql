-- Half-precision numbers lie 2 ** (exponent - 10) apart, and the exponent is at least -14.
WITH measured AS (
    SELECT * EXCLUDE (
        carrier_cb_wr_te, carrier_qb_dt_de, carrier_fb, carrier_hb_rb, is_home,
        quarter_1, quarter_2, quarter_3, quarter_4, quarter_5, down_1, down_2, down_3, down_4,
        grass, precipitation, open_air, within_1, within_2, in_lane, nearest_gap, yards
    )
    FROM {{play_features}}
)
SELECT game_id, play_id, list_transform(
    [COLUMNS(* EXCLUDE (game_id, play_id))],
    lambda v: if(
        abs(v) >= 65520,
        sign(v) * 'inf'::DOUBLE,
        round_even(v / 2 ** (floor(log2(greatest(abs(v), 1 / 16384))) - 10), 0)
            * 2 ** (floor(log2(greatest(abs(v), 1 / 16384))) - 10)
    )
)[1]
FROM measured
