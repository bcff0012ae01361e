-- Every line's fields as text, as whole numbers and as real numbers, and what becomes of the line.
WITH split AS (
    SELECT *, [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM tracking_csv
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
SELECT *, [try_cast(number AS INT) FOR number IN longs] AS ints, CASE
    WHEN coalesce(raw_line, '') = '' OR fields[1] = 'game_id' THEN 'skipped'
    WHEN len(fields) = 41 AND list_count(longs[1:3]) = 3 THEN 'accepted'
    ELSE 'rejected'
END AS outcome
FROM typed
