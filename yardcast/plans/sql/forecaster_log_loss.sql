WITH losses AS (
    SELECT
        forecaster,
        -ln(greatest(max(chance) FILTER (gain = yards), 1e-7)) AS loss,
        abs(yards - first(gain ORDER BY chance DESC, gain)) AS miss
    FROM {{scored_bins}}
    GROUP BY game_id, play_id, forecaster, yards
)
SELECT
    forecaster,
    count(*) AS plays,
    avg(loss) AS log_loss,
    avg(loss * (1 + miss / 198)) AS ordinal_log_loss,
    count(*) FILTER (miss = 0) AS modal_hits
FROM losses
GROUP BY ALL
