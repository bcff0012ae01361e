-- The rows of the plays with exactly one carrier row, and their offsets to it.
WITH players AS {{standard_rows}}, carriers AS (
    SELECT game_id, play_id, min(x_std) AS carrier_x, min(y_std) AS carrier_y
    FROM players
    WHERE is_carrier
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT *, x_std - carrier_x AS dx, y_std - carrier_y AS dy
FROM players
JOIN carriers USING (game_id, play_id)
