SELECT forecaster, count(*) AS plays, avg(score) AS crps FROM {{scored_forecasts}} GROUP BY ALL
