SELECT
    forecaster,
    gain,
    count(*) AS plays,
    avg(forecast) AS forecast_share,
    avg(observed) AS observed_share,
    avg((forecast - observed) ** 2) AS bin_error
FROM {{scored_bins}}
GROUP BY ALL
