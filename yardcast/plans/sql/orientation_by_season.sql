SELECT
    season,
    count(*) AS row_count,
    avg(180 - abs(180 - abs(orientation - dir) % 360)) AS raw_gap,
    avg(180 - abs(180 - abs(orientation_std - dir_std) % 360)) AS corrected_gap
FROM {{standard_rows}}
WHERE orientation IS NOT NULL AND dir IS NOT NULL
GROUP BY ALL
