-- uses: placed_facts
SELECT crime_id, source_id, crime_date, lsoa_code, borough_id, weather_id, pop_id FROM placed_facts
