-- The trend mart with one row per category.
-- uses: weather_trend
SELECT borough_name, year, month, unnest(['Theft', 'Violent', 'Antisocial', 'Other']) AS category,
       unnest([theft_rate, violent_rate, antisocial_rate, other_rate]) AS rate, temp, rainfall, sun_hours
FROM weather_trend
