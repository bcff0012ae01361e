SELECT row_order, game_id, play_id, player_id
FROM tracking
WHERE game_id IN (SELECT game_id FROM game_lists WHERE list_name = 'review')
