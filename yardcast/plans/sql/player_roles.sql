WITH aliases(code, alias) AS (
    VALUES ('ARI', 'ARZ'), ('BAL', 'BLT'), ('CLE', 'CLV'), ('HOU', 'HST')
)
SELECT
    row_order,
    coalesce(home.alias, home_team_abbr) AS home_abbr,
    coalesce(visitor.alias, visitor_team_abbr) AS visitor_abbr,
    CASE WHEN possession_team = home_abbr THEN 'home' ELSE 'away' END AS offense_side,
    (team = offense_side) IS TRUE AS on_offense,
    (player_id = rusher_id) IS TRUE AS is_carrier
FROM tracking
LEFT JOIN aliases AS home ON home.code = home_team_abbr
LEFT JOIN aliases AS visitor ON visitor.code = visitor_team_abbr
