-- uses: dim_borough, calendar_months, fact_crime, dim_population, dim_weather
SELECT *
FROM (SELECT borough_id, date_key, borough_name,
             (SELECT count(*) FROM fact_crime f
              WHERE f.borough_id = c.borough_id AND f.crime_date = c.date_key) AS fact_count,
             EXISTS (FROM dim_population p
                     WHERE p.borough_id = c.borough_id AND p.year = c.date_key // 100) AS has_population,
             EXISTS (FROM dim_weather w WHERE w.grid_id = c.grid_id AND w.date_key = c.date_key) AS has_weather
      FROM (SELECT *, unnest((SELECT list(date_key) FROM calendar_months WHERE year <= 2016)) AS date_key
            FROM dim_borough) c)
WHERE fact_count = 0 OR NOT has_population OR NOT has_weather
