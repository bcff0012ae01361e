-- The answers of the default predictor, the harmonic probe.
WITH usable AS (
    SELECT DISTINCT delivery_id, game_id, play_id
    FROM play_feed
    WHERE len([1 FOR p IN players IF p.player_id = p.rusher_id]) = 1
), inputs AS (
    SELECT delivery_id, unnest(range(44)) AS place, unnest(features) AS reading
    FROM (
        SELECT delivery_id,
            [*COLUMNS(* EXCLUDE (delivery_id, game_id, play_id))]::DOUBLE[] AS features
        FROM {{stream_features}})
    UNION ALL
    SELECT delivery_id, 44 + (ix * 41 + iy) * 8 + channel, cell_value FROM {{stream_tiles}}
), bins AS (
    SELECT delivery_id, bin,
        exp(sum(tanh(reading) * cos(place * (bin + 1))) / 10 - abs(bin - 102) / 3) AS odds
    FROM (SELECT *, unnest(range(199)) AS bin FROM inputs)
    GROUP BY delivery_id, bin
), listed AS (
    SELECT delivery_id, list(odds ORDER BY bin) AS all_odds, sum(odds) AS total
    FROM bins
    GROUP BY delivery_id
)
SELECT delivery_id, game_id, play_id, [odds / total FOR odds IN all_odds] AS pmf
FROM usable JOIN listed USING (delivery_id)
