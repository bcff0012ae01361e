-- Half-precision numbers lie 2 ** (exponent - 10) apart, and the exponent is at least -14.
WITH channels AS (
    SELECT game_id, play_id, ix, iy,
        unnest([0, 1, 2, 3]) + if(on_offense, 0, 4) AS channel,
        unnest([1, speed, accel, dis]) AS reading,
        unnest([1, 10, 15, 1.5]::DOUBLE[]) AS divisor
    FROM {{drawn_rows}}
), scaled AS (
    SELECT
        *,
        2 ** (floor(log2(greatest(abs(reading), 1 / 16384))) - 10) AS reading_step,
        round_even(round_even(reading / reading_step, 0) * reading_step / divisor * 100, 0) / 100
            AS rounded,
        2 ** (floor(log2(greatest(abs(rounded), 1 / 16384))) - 10) AS step
    FROM channels
    WHERE abs(reading) < 65520
)
SELECT game_id, play_id, ix, iy, channel, round_even(rounded / step, 0) * step AS cell_value
FROM scaled
WHERE cell_value <> 0
