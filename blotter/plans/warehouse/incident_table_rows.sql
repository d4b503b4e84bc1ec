-- The rows that a sound warehouse holds in each of its four incident tables.
-- uses: clean_incidents, dim_geography, calendar_months, placed_facts, stored_facts
WITH typed AS (SELECT * FROM clean_incidents WHERE crime_type IS NOT NULL)
SELECT 'dim_crime' AS table_name, crime_date, crime_id, source_id FROM typed
UNION ALL
SELECT 'fact_crime', crime_date, crime_id, source_id FROM stored_facts
UNION ALL
SELECT 'quarantined_facts', crime_date, crime_id, source_id FROM placed_facts ANTI JOIN stored_facts USING (crime_id)
UNION ALL
SELECT 'waiting_incidents', crime_date, crime_id, source_id
FROM typed JOIN dim_geography USING (lsoa_code)
WHERE crime_date NOT IN (SELECT date_key FROM calendar_months)
