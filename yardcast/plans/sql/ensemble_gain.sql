WITH pooled AS (
    SELECT *, count(*) OVER bin AS members, sum(chance) OVER bin AS total
    FROM {{scored_bins}}
    WINDOW bin AS (PARTITION BY game_id, play_id, gain)
), running AS (
    SELECT
        *,
        least(sum(total / members) OVER so_far, 1) AS with_all,
        least(sum((total - chance) / (members - 1)) OVER so_far, 1) AS without_own
    FROM pooled
    WHERE members > 1
    WINDOW so_far AS (PARTITION BY game_id, play_id, forecaster ORDER BY gain)
)
SELECT
    forecaster,
    count(*) // 199 AS plays,
    avg((forecast - observed) ** 2) AS own_crps,
    avg((with_all - observed) ** 2) AS ensemble_crps,
    avg((without_own - observed) ** 2) AS others_crps
FROM running
GROUP BY forecaster
