-- Least squares by successive residuals: take out the borough means, then temperature, then rain.
-- uses: category_rates
WITH centred AS (
    SELECT category, rate - avg(rate) OVER borough AS y, temp - avg(temp) OVER borough AS t,
           rainfall - avg(rainfall) OVER borough AS r, sun_hours - avg(sun_hours) OVER borough AS s
    FROM category_rates
    WHERE temp + rainfall + sun_hours IS NOT NULL
    WINDOW borough AS (PARTITION BY category, borough_name)
), without_temp AS (
    SELECT *, r - t * sum(r * t) OVER own / nullif(sum(t * t) OVER own, 0) AS r1,
           s - t * sum(s * t) OVER own / nullif(sum(t * t) OVER own, 0) AS s1
    FROM centred
    WINDOW own AS (PARTITION BY category)
), without_rain AS (
    SELECT *, s1 - r1 * sum(s1 * r1) OVER own / nullif(sum(r1 * r1) OVER own, 0) AS s2
    FROM without_temp
    WINDOW own AS (PARTITION BY category)
), slopes AS (
    SELECT category, sum(y * s2) / sum(s2 * s2) AS sun_slope,
           (sum(y * r1) - sun_slope * sum(s * r1)) / sum(r1 * r1) AS rain_slope,
           (sum(y * t) - rain_slope * sum(r * t) - sun_slope * sum(s * t)) / sum(t * t) AS temp_slope
    FROM without_rain
    GROUP BY category
    HAVING sum(t * t) > 1e-12 AND sum(r1 * r1) > 1e-12 AND sum(s2 * s2) > 1e-12
)
SELECT category, count(y) AS observations, temp_slope, rain_slope, sun_slope,
       sqrt(avg(pow(y - temp_slope * t - rain_slope * r - sun_slope * s, 2))) AS rmse
FROM (SELECT unnest(['Theft', 'Violent', 'Antisocial', 'Other']) AS category)
LEFT JOIN centred USING (category)
LEFT JOIN slopes USING (category)
GROUP BY category, temp_slope, rain_slope, sun_slope
