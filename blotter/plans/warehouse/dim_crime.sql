-- uses: incident_timeline, label_dictionaries
WITH ids AS (SELECT label_kind, lower(rtrim(label, ' ')) AS label_key, label_id FROM label_dictionaries)
SELECT crime_id, source_id, c.label_id AS crime_type_id, a.label_id AS first_outcome_id, z.label_id AS final_outcome_id
FROM incident_timeline
JOIN ids c ON c.label_kind = 'crime_type' AND c.label_key = lower(rtrim(crime_type, ' '))
JOIN ids a ON a.label_kind = 'first_outcome' AND a.label_key = lower(rtrim(first_outcome, ' '))
JOIN ids z ON z.label_kind = 'final_outcome' AND z.label_key = lower(rtrim(final_outcome, ' '))
