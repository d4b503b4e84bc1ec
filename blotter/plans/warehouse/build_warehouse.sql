-- uses: dim_borough, dim_geography, dim_date, dim_population, dim_weather
-- uses: label_dictionaries, dim_crime, fact_crime, stored_facts
SELECT 'fact_crime' AS table_name, count(*) AS stored_rows,
       (SELECT count(*) FROM fact_crime) - count(*) AS quarantined_rows
FROM stored_facts
UNION ALL SELECT 'dim_crime', count(*), 0 FROM dim_crime
UNION ALL SELECT 'dim_borough', count(*), 0 FROM dim_borough
UNION ALL SELECT 'dim_geography', count(*), 0 FROM dim_geography
UNION ALL SELECT 'dim_date', count(*), 0 FROM dim_date
UNION ALL SELECT 'dim_population', count(*), 0 FROM dim_population
UNION ALL SELECT 'dim_weather', count(*), 0 FROM dim_weather
UNION ALL SELECT 'dict_crime_type', count(*), 0 FROM label_dictionaries WHERE label_kind = 'crime_type'
UNION ALL SELECT 'dict_first_outcome', count(*), 0 FROM label_dictionaries WHERE label_kind = 'first_outcome'
UNION ALL SELECT 'dict_final_outcome', count(*), 0 FROM label_dictionaries WHERE label_kind = 'final_outcome'
