-- The plays that give a training example, and the side that the holdout list puts them on.
SELECT
    *,
    if(game_id IN (SELECT game_id FROM game_lists WHERE list_name = 'holdout'), 'valid', 'train')
        AS side
FROM {{single_carrier_plays}}
WHERE yards BETWEEN -99 AND 99
