WITH training AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (game_id, play_id, yards))::DOUBLE FROM {{play_features}})
    ON COLUMNS(*) INTO NAME feature VALUE value
), feed AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (delivery_id, game_id, play_id))::DOUBLE FROM {{stream_features}}
    )
    ON COLUMNS(*) INTO NAME feature VALUE value
), profile AS (
    SELECT feature, min(value) AS train_min, max(value) AS train_max,
        avg(value) AS train_mean, stddev_pop(value) AS train_sd
    FROM training
    GROUP BY ALL
)
SELECT profile.*, avg(value) AS feed_mean, stddev_pop(value) AS feed_sd,
    count(*) FILTER (value NOT BETWEEN train_min AND train_max) AS feed_outside
FROM profile
LEFT JOIN feed USING (feature)
GROUP BY ALL
