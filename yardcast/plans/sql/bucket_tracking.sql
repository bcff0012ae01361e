-- The layout loses and doubles no row.
SELECT row_order, game_id, play_id, player_id FROM tracking
