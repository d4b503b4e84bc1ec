-- uses: categorised_facts
SELECT borough_name, crime_date,
       nullif(count(*) FILTER (category = 'Theft'), 0) AS theft,
       nullif(count(*) FILTER (category = 'Violent'), 0) AS violent,
       nullif(count(*) FILTER (category = 'Antisocial'), 0) AS antisocial,
       nullif(count(*) FILTER (category = 'Other'), 0) AS other
FROM categorised_facts
WHERE crime_date IN (201606, 201607)
GROUP BY borough_name, crime_date
