WITH reports AS (
    SELECT
        wind_speed,
        lower(wind_speed).replace('mph', '')
            .regexp_replace('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS report,
        regexp_replace(report, '[\pZ\t-\r\x85]', ' ', 'g') AS spaced,
        CASE
            WHEN report LIKE '%-%'
                THEN [trim(split_part(spaced, '-', 1)), trim(split_part(spaced, '-', 2))]
            WHEN report LIKE '%gusts up to%'
                THEN [split_part(spaced, ' ', 1), split_part(spaced, ' ', -1)]
        END AS ends,
        count(*) AS row_count,
        count(DISTINCT game_id) AS games
    FROM tracking
    GROUP BY wind_speed
)
SELECT
    wind_speed,
    CASE
        WHEN regexp_full_match(ends[1], '[0-9]+') AND regexp_full_match(ends[2], '[0-9]+')
            THEN (try_cast(ends[1] AS DOUBLE) + try_cast(ends[2] AS DOUBLE)) / 2
        WHEN regexp_full_match(report, '[0-9]*\.?[0-9]*') THEN try_cast(report AS DOUBLE)
    END AS wind_mph,
    row_count,
    games
FROM reports
