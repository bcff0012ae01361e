WITH examples AS {{usable_plays}}, gains AS (
    SELECT
        gain::INT AS gain,
        (SELECT count(*) FROM examples WHERE side = 'train' AND yards = gain) AS train_plays,
        (SELECT count(*) FROM examples WHERE side = 'valid' AND yards = gain) AS valid_plays,
        (SELECT avg(if(yards <= gain, 1, 0)) FROM examples WHERE side = 'train') AS cdf
    FROM range(-99, 100) AS bins(gain)
), errors AS (
    SELECT *, (
        SELECT avg((cdf - if(yards <= gain, 1, 0)) ** 2) FROM examples WHERE side = 'valid'
    ) AS bin_error
    FROM gains
)
SELECT *, avg(bin_error) OVER () AS valid_crps FROM errors
