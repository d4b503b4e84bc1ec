-- uses: count_change_forecast, category_matrix
WITH forecasts AS (
    SELECT borough_name, theft + theft_change AS theft_forecast, violent + violent_change AS violent_forecast,
           antisocial + antisocial_change AS antisocial_forecast, other + other_change AS other_forecast
    FROM count_change_forecast JOIN category_matrix USING (borough_name)
    WHERE crime_date = 201606
), errors AS (
    SELECT forecasts.*, 100 * (theft_forecast - theft) / theft AS theft_error,
           100 * (violent_forecast - violent) / violent AS violent_error,
           100 * (antisocial_forecast - antisocial) / antisocial AS antisocial_error,
           100 * (other_forecast - other) / other AS other_error
    FROM forecasts JOIN category_matrix USING (borough_name)
    WHERE crime_date = 201607
)
SELECT *, (2 * theft_error + violent_error + antisocial_error) / 4 AS inaccuracy,
       (theft_error + violent_error + antisocial_error + other_error) / 4 AS inaccuracy_equal
FROM errors
