SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(ints[38]) FILTER (outcome = 'accepted') AS labelled
FROM {{csv_fields}}
GROUP BY file_name
