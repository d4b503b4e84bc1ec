-- uses: clean_incidents, fact_crime, calendar_months, dim_geography, dim_weather, dim_population
-- uses: street_rows, outcome_rows
WITH orphans(relation, missing_key) AS (
    SELECT 'crime_date', CAST(crime_date AS VARCHAR) FROM clean_incidents ANTI JOIN calendar_months
        ON date_key = crime_date
    UNION ALL SELECT 'lsoa_code', lsoa_code FROM clean_incidents ANTI JOIN dim_geography USING (lsoa_code)
    UNION ALL SELECT 'weather_id', CAST(weather_id AS VARCHAR) FROM fact_crime ANTI JOIN dim_weather USING (weather_id)
    UNION ALL SELECT 'pop_id', CAST(pop_id AS VARCHAR) FROM fact_crime ANTI JOIN dim_population USING (pop_id)
    UNION ALL SELECT 'outcome_crime_id', crime_id FROM outcome_rows ANTI JOIN street_rows USING (force_name, crime_id)
)
SELECT relation, missing_key, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
