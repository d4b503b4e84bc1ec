-- uses: seasonal_means
-- The constants are the default baselines: four rates per 1,000, then rainfall, temperature and sunshine.
WITH rate_baselines(category, baseline) AS (
    VALUES ('Theft', 5.11786381094887), ('Violent', 2.50336676817331),
           ('Antisocial', 3.19514114905938), ('Other', 0.199491466424345)
), compared AS (
    SELECT m.*,
           if(p.place IS NULL OR p.rate = 0, baseline, p.rate) AS old_rate,
           if(p.place IS NULL OR p.rainfall = 0, 62.4495757575758, p.rainfall) AS old_rainfall,
           if(p.place IS NULL OR p.temp = 0, 10.3188484848485, p.temp) AS old_temp,
           if(p.place IS NULL OR p.sun_hours = 0, 52.8869090909091, p.sun_hours) AS old_sun_hours
    FROM seasonal_means m
    JOIN rate_baselines b ON b.category = m.category
    LEFT JOIN seasonal_means p ON p.category = m.category AND p.place + 1 = m.place
)
SELECT category, month, (rate - old_rate) / old_rate AS rate_diff,
       (rainfall - old_rainfall) / old_rainfall AS rain_diff,
       (temp - old_temp) / old_temp AS temp_diff, (sun_hours - old_sun_hours) / old_sun_hours AS sun_diff
FROM compared
