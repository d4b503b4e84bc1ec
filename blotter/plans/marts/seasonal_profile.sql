-- uses: weather_trend
SELECT month, count(*) AS borough_months, avg(theft_rate) AS theft_rate, avg(violent_rate) AS violent_rate,
       avg(antisocial_rate) AS antisocial_rate, avg(other_rate) AS other_rate,
       avg(temp) AS temp, avg(rainfall) AS rainfall, avg(sun_hours) AS sun_hours
FROM weather_trend
GROUP BY month
