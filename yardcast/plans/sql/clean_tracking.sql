SELECT *
FROM (SELECT row_order, game_id, play_id, player_id FROM tracking)
JOIN {{player_roles}} USING (row_order)
JOIN {{standardize_tracking}} USING (row_order)
JOIN {{game_situation}} USING (row_order)
JOIN {{player_profiles}} USING (row_order)
JOIN {{game_conditions}} USING (row_order)
JOIN {{projected_positions}} USING (row_order)
JOIN {{carrier_offsets}} USING (row_order, game_id, play_id)
