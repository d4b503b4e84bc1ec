-- uses: clean_incidents, dim_geography
SELECT force_name, crime_date, if(crime_date < 201201, 'before', 'after') AS side, count(*) AS incidents
FROM clean_incidents
JOIN dim_geography USING (lsoa_code)
WHERE crime_type IS NOT NULL AND crime_date NOT BETWEEN 201201 AND 201812
GROUP BY force_name, crime_date
