-- One row for each label that an incident carries.
-- uses: incident_timeline
SELECT force_name, label_kind, label, lower(rtrim(label, ' ')) AS label_key
FROM (SELECT force_name,
             unnest(['crime_type', 'first_outcome', 'final_outcome']) AS label_kind,
             unnest([crime_type, first_outcome, final_outcome]) AS label
      FROM incident_timeline)
WHERE label IS NOT NULL
