-- uses: category_panel
SELECT borough_name, year, month,
       theft / population * 1000 AS theft_rate, violent / population * 1000 AS violent_rate,
       antisocial / population * 1000 AS antisocial_rate, other / population * 1000 AS other_rate,
       temp, rainfall, sun_hours
FROM category_panel
