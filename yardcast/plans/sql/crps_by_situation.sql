WITH factors AS (
    SELECT score, yards, expected_yards,
        unnest(['season', 'down', 'within_2', 'in_lane']) AS factor,
        unnest([season, down, within_2, in_lane]) AS factor_value
    FROM {{scored_ensemble}}
    JOIN {{defender_pressure}} USING (game_id, play_id)
)
SELECT factor, factor_value, count(*) AS plays, avg(score) AS crps,
    avg(yards) AS mean_yards, avg(expected_yards) AS mean_expected
FROM factors
GROUP BY ALL
