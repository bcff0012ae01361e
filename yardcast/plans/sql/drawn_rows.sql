-- The rows that win a cell of the 41 x 41 tile.
SELECT *, ceil(2 * dx)::INT + 10 AS ix, ceil(2 * dy)::INT + 20 AS iy
FROM {{rows_around_carrier}}
WHERE dx > -5.5 AND dx <= 15 AND dy BETWEEN -10 AND 10
QUALIFY row_order = max(row_order) OVER (PARTITION BY game_id, play_id, on_offense, ix, iy)
