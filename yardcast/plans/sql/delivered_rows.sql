-- The feed as unlabelled tracking rows. The delivery id takes the place of the play id, so that
-- statements about plays treat every delivery on its own.
WITH listed AS (
    SELECT * EXCLUDE (players, play_id),
        unnest(players) AS player, generate_subscripts(players, 1) AS place
    FROM (SELECT DISTINCT ON (delivery_id) * FROM play_feed)
)
SELECT
    row_number() OVER (ORDER BY delivery_id, place) AS row_order,
    delivery_id AS play_id,
    * EXCLUDE (player, delivery_id),
    unnest(player),
    NULL::INT AS yards
FROM listed
WHERE player IS NOT NULL
