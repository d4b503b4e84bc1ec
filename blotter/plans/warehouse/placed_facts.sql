-- The facts with their borough and calendar month.
-- uses: clean_incidents, dim_geography, dim_borough, calendar_months
SELECT crime_id, source_id, force_name, crime_date, year, month, season, lsoa_code, borough_id, borough_name, grid_id,
       lower(rtrim(crime_type, ' ')) AS type_key,
       TRY_CAST(concat(crime_date, grid_id) AS BIGINT) AS weather_id,
       TRY_CAST(concat(year, borough_id) AS BIGINT) AS pop_id
FROM clean_incidents
JOIN dim_geography USING (lsoa_code)
JOIN dim_borough USING (borough_id)
JOIN calendar_months ON date_key = crime_date
WHERE crime_type IS NOT NULL
