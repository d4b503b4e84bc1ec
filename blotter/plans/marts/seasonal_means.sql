-- The typical year with one row per category, and each month's place in it.
-- uses: category_rates
SELECT category, month, avg(rate) AS rate, avg(rainfall) AS rainfall, avg(temp) AS temp, avg(sun_hours) AS sun_hours,
       row_number() OVER (PARTITION BY category ORDER BY month) AS place,
       count(*) OVER (PARTITION BY category) AS places
FROM category_rates
GROUP BY category, month
