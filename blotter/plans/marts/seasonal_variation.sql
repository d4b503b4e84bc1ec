-- uses: seasonal_means
SELECT m.category, m.month,
       (m.rate - p.rate) / nullif(p.rate, 0) AS rate_diff,
       (m.rainfall - p.rainfall) / nullif(p.rainfall, 0) AS rain_diff,
       (m.temp - p.temp) / nullif(p.temp, 0) AS temp_diff,
       (m.sun_hours - p.sun_hours) / nullif(p.sun_hours, 0) AS sun_diff
FROM seasonal_means m
JOIN seasonal_means p ON p.category = m.category AND p.place % p.places + 1 = m.place
