-- Each row's surface, weather, venue and wind as numbers.
SELECT row_order, grass, precipitation, open_air, wind_mph
FROM tracking
JOIN {{surface_and_weather}} AS surface
    ON tracking.turf IS NOT DISTINCT FROM surface.turf
    AND tracking.game_weather IS NOT DISTINCT FROM surface.game_weather
JOIN {{venue_types}} AS venue ON tracking.stadium_type IS NOT DISTINCT FROM venue.stadium_type
JOIN {{wind_speeds}} AS wind ON tracking.wind_speed IS NOT DISTINCT FROM wind.wind_speed
