-- uses: decided_facts, covered_months, label_dictionaries
WITH spellings AS (SELECT label_kind, lower(rtrim(label, ' ')) AS label_key, label FROM label_dictionaries)
SELECT crime_id, source_id, crime_date, season, lsoa_code, borough_name, population,
       c.label AS crime_type, category AS crime_category, a.label AS first_outcome, z.label AS final_outcome,
       deciding_category, temp, rainfall, sun_hours
FROM decided_facts
JOIN covered_months USING (borough_id, crime_date)
JOIN spellings c ON c.label_kind = 'crime_type' AND c.label_key = type_key
JOIN spellings a ON a.label_kind = 'first_outcome' AND a.label_key = first_key
JOIN spellings z ON z.label_kind = 'final_outcome' AND z.label_key = final_key
