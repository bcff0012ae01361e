-- Each row's birth date and handoff date, null where they are not written in the exact form.
SELECT
    row_order,
    CASE WHEN regexp_full_match(player_birth_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        THEN try_strptime(player_birth_date, '%m/%d/%Y')::DATE END AS born,
    CASE WHEN regexp_full_match(time_handoff[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(time_handoff[1:10], '%Y-%m-%d')::DATE END AS played
FROM tracking
