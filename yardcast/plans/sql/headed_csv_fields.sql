-- The fields of every line of the league's files, put in our order by the header of its file.
WITH cut AS (
    SELECT file_name, raw_line, row_number() OVER (ORDER BY file_name, line_id) - 1 AS line_no, [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            ',' || ltrim(raw_line, chr(65279)), ',("(?:[^"]|"")*"|[^,]*)', 1
        )
    ] AS written
    FROM league_csv
), headers AS (
    SELECT file_name, arg_min(written, line_no) AS names FROM cut WHERE raw_line <> '' GROUP BY ALL
), split AS (
    SELECT line_no AS line_id, len(written) = len(names) AS is_whole, [
        written[list_position(names, wanted)]
        FOR wanted IN [
            'GameId', 'PlayId', 'NflId', 'NflIdRusher', 'Season', 'Team', 'X', 'Y', 'S', 'A', 'Dis',
            'Orientation', 'Dir', 'PlayDirection', 'HomeTeamAbbr', 'VisitorTeamAbbr',
            'PossessionTeam', 'FieldPosition', 'YardLine', 'Quarter', 'Down', 'Distance',
            'GameClock', 'HomeScoreBeforePlay', 'VisitorScoreBeforePlay', 'TimeHandoff',
            'PlayerBirthDate', 'PlayerHeight', 'PlayerWeight', 'JerseyNumber', 'Position', 'Turf',
            'GameWeather', 'StadiumType', 'WindSpeed', 'Temperature', 'Humidity', 'Yards'
        ]
    ] AS fields
    FROM cut JOIN headers USING (file_name)
), typed AS (
    SELECT
        *,
        [if(field IN ('', 'NA', 'NaN'), NULL, field) FOR field IN fields] AS texts,
        [
            if(regexp_full_match(field, ' *[+-]?[0-9]+ *'), try_cast(field AS BIGINT), NULL)
            FOR field IN fields
        ] AS longs,
        [
            if(
                regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(field AS DOUBLE)),
                try_cast(field AS DOUBLE),
                NULL
            )
            FOR field IN fields
        ] AS reals
    FROM split
)
SELECT
    *,
    [try_cast(number AS INT) FOR number IN longs] AS ints,
    if(is_whole AND list_count(longs[1:3]) = 3, 'accepted', 'left out') AS outcome
FROM typed
