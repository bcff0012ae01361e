SELECT
    (row_number() OVER (ORDER BY round(score, 12) DESC, game_id, play_id))::INT AS place,
    game_id, play_id, yards, members, modal_yards, score
FROM {{scored_ensemble}}
QUALIFY place <= 100
