SELECT
    stadium_type,
    lower(stadium_type)
        .regexp_replace('[[:punct:]]', '', 'g')
        .regexp_replace(' +', ' ', 'g')
        .regexp_replace('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        .replace('outside', 'outdoor')
        .replace('outdor', 'outdoor')
        .replace('outddors', 'outdoor')
        .replace('outdoors', 'outdoor')
        .replace('oudoor', 'outdoor')
        .replace('indoors', 'indoor')
        .replace('ourdoor', 'outdoor')
        .replace('retractable', 'rtr.') AS venue_text,
    CASE
        WHEN venue_text LIKE '%outdoor%' OR venue_text LIKE '%open%' THEN 1
        WHEN venue_text LIKE '%indoor%' OR venue_text LIKE '%closed%' THEN 0
    END AS open_air,
    count(*) AS row_count,
    count(DISTINCT game_id) AS games
FROM tracking
GROUP BY stadium_type
