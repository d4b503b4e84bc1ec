-- uses: weather_trend
SELECT b.borough_name, (t.temp - b.temp) / nullif(b.temp, 0) AS temp_change,
       (t.rainfall - b.rainfall) / nullif(b.rainfall, 0) AS rain_change,
       (t.sun_hours - b.sun_hours) / nullif(b.sun_hours, 0) AS sun_change
FROM weather_trend b
JOIN weather_trend t USING (borough_name)
WHERE (b.year, b.month, t.year, t.month) = (2016, 6, 2016, 7)
