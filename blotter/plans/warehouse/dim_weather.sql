-- uses: weather_series
SELECT weather_id, date_key, grid_id,
       max(value) FILTER (measure = 'temp') AS temp,
       max(value) FILTER (measure = 'rainfall') AS rainfall,
       max(value) FILTER (measure = 'sun_hours') AS sun_hours
FROM weather_series
WHERE date_key BETWEEN 201201 AND 201812 AND grid_id IN (SELECT grid_id FROM boroughs)
GROUP BY weather_id, date_key, grid_id
HAVING count(*) = 3
