SELECT
    game_id,
    play_id,
    count(*) FILTER (carrier_dist <= 1) AS within_1,
    count(*) FILTER (carrier_dist <= 2) AS within_2,
    count(*) FILTER (in_front = 1) AS in_lane,
    min(lane_gap) AS nearest_gap
FROM {{carrier_offsets}}
GROUP BY game_id, play_id
