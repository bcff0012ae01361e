-- The tracking rows with NaN and infinities turned into null.
SELECT * REPLACE (
    CASE WHEN isfinite(x) THEN x END AS x,
    CASE WHEN isfinite(y) THEN y END AS y,
    CASE WHEN isfinite(speed) THEN speed END AS speed,
    CASE WHEN isfinite(accel) THEN accel END AS accel,
    CASE WHEN isfinite(dis) THEN dis END AS dis,
    CASE WHEN isfinite(orientation) THEN orientation END AS orientation,
    CASE WHEN isfinite(dir) THEN dir END AS dir,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    CASE WHEN isfinite(humidity) THEN humidity END AS humidity
)
FROM tracking
