-- uses: category_rates
SELECT borough_name, year, month, category, rate,
       coalesce(lag(rate) OVER history, 0) AS previous_rate,
       year * 12 + month - lag(year * 12 + month) OVER history AS months_back,
       (rate - lag(rate) OVER history) / nullif(lag(rate) OVER history, 0) AS relative_change,
       avg(rate) OVER (PARTITION BY category, month) AS month_mean
FROM category_rates
WINDOW history AS (PARTITION BY borough_name, category ORDER BY year, month)
