WITH plays AS (
    SELECT game_id, play_id, max(yards) AS yards FROM tracking GROUP BY ALL
)
SELECT
    *,
    CASE WHEN yards BETWEEN -99 AND 99 THEN 99 + yards END AS label_bin,
    CASE WHEN label_bin >= 0 THEN [if(gain = yards, 1, 0) FOR gain IN range(-99, 100)] END
        AS one_hot,
    CASE WHEN label_bin >= 0 THEN [if(gain >= yards, 1, 0) FOR gain IN range(-99, 100)] END
        AS step_cdf
FROM plays
