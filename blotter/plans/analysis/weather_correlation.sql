-- uses: category_rates
SELECT borough_name, category, measure, count(reading) AS months,
       CASE WHEN count(DISTINCT reading) > 1 AND count(DISTINCT rate) FILTER (reading IS NOT NULL) > 1
            THEN corr(rate, reading) END AS correlation
FROM (SELECT *, unnest(['temp', 'rainfall', 'sun_hours']) AS measure, unnest([temp, rainfall, sun_hours]) AS reading
      FROM category_rates)
GROUP BY borough_name, category, measure
