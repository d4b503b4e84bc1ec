-- The counts behind the efficiency mart.
-- uses: decided_facts, covered_months
SELECT borough_name, year, month, population, temp, rainfall, sun_hours, count(*) AS facts,
       count(*) FILTER (deciding_category = 'Warning') AS warnings,
       count(*) FILTER (deciding_category = 'Penalty Issued') AS penalties
FROM decided_facts
JOIN covered_months USING (borough_id, crime_date)
GROUP BY ALL
