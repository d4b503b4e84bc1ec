-- The counts behind the trend mart.
-- uses: categorised_facts, covered_months
SELECT borough_name, crime_date, year, month, population, temp, rainfall, sun_hours,
       count(*) FILTER (category = 'Theft') AS theft,
       count(*) FILTER (category = 'Violent') AS violent,
       count(*) FILTER (category = 'Antisocial') AS antisocial,
       count(*) FILTER (category = 'Other') AS other
FROM categorised_facts
JOIN covered_months USING (borough_id, crime_date)
GROUP BY ALL
