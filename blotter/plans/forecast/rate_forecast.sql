-- uses: weather_trend, weather_change
SELECT borough_name, year, month,
       theft_rate AS last_theft, violent_rate AS last_violent, antisocial_rate AS last_antisocial,
       other_rate AS last_other,
       theft_rate * factor AS new_theft, violent_rate * factor AS new_violent,
       antisocial_rate * factor AS new_antisocial, other_rate * factor AS new_other
FROM weather_trend
JOIN (SELECT borough_name, 1 + 0.7530688 * ((temp_change + rain_change + sun_change) / 3) AS factor FROM weather_change)
    USING (borough_name)
WHERE (year, month) = (2016, 6)
