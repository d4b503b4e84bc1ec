-- uses: rate_forecast, category_panel
SELECT borough_name, (new_theft - last_theft) * population / 1000 AS theft_change,
       (new_violent - last_violent) * population / 1000 AS violent_change,
       (new_antisocial - last_antisocial) * population / 1000 AS antisocial_change,
       (new_other - last_other) * population / 1000 AS other_change
FROM rate_forecast
JOIN category_panel USING (borough_name, year, month)
