WITH fates AS (
    SELECT k, on_offense, CASE
        WHEN dx IS NULL OR dy IS NULL THEN 'unplaced'
        WHEN abs(dx) > 15 OR abs(dy) > 10 THEN 'outside_box'
        WHEN ceil(k * dx) < -5 * k THEN 'cropped'
    END AS lost, max(row_order) OVER (
        PARTITION BY k, game_id, play_id, on_offense, lost, ceil(k * dx) + 0, ceil(k * dy) + 0
    ) > row_order AS beaten
    FROM (SELECT *, unnest([1, 2, 4]) AS k FROM {{rows_around_carrier}})
)
SELECT
    k AS cells_per_yard,
    on_offense,
    count(*) FILTER (lost = 'unplaced') AS unplaced,
    count(*) FILTER (lost = 'outside_box') AS outside_box,
    count(*) FILTER (lost = 'cropped') AS cropped,
    count(*) FILTER (lost IS NULL AND beaten) AS overwritten,
    count(*) FILTER (lost IS NULL AND NOT beaten) AS drawn
FROM fates
GROUP BY ALL
