-- uses: incident_timeline, dictionary_extend, stored_facts
WITH ids AS (SELECT label_kind, lower(rtrim(label, ' ')) AS label_key, label_id FROM dictionary_extend)
SELECT t.crime_id, t.source_id, t.force_name,
       c.label_id AS crime_type_id, a.label_id AS first_outcome_id, z.label_id AS final_outcome_id,
       f.crime_date, f.lsoa_code, f.weather_id, f.pop_id
FROM incident_timeline t
JOIN ids c ON c.label_kind = 'crime_type' AND c.label_key = lower(rtrim(t.crime_type, ' '))
JOIN ids a ON a.label_kind = 'first_outcome' AND a.label_key = lower(rtrim(t.first_outcome, ' '))
JOIN ids z ON z.label_kind = 'final_outcome' AND z.label_key = lower(rtrim(t.final_outcome, ' '))
LEFT JOIN stored_facts f ON f.crime_id = t.crime_id
