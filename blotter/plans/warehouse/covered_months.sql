-- The borough-months that have both a population and weather.
-- uses: dim_borough, dim_population, dim_weather
SELECT b.borough_id, w.date_key AS crime_date, p.population, w.temp, w.rainfall, w.sun_hours
FROM dim_borough b
JOIN dim_weather w ON w.grid_id = b.grid_id
JOIN dim_population p ON p.borough_id = b.borough_id AND p.year = w.date_key // 100
