-- Each incident with its folded labels and their categories.
-- uses: incident_timeline, label_categories
SELECT t.*, c.label_key AS type_key, a.label_key AS first_key, z.label_key AS final_key,
       c.category, a.category AS first_category, z.category AS final_category,
       CASE WHEN a.category = 'No Consequence' THEN z.category ELSE a.category END AS deciding_category
FROM incident_timeline t
JOIN label_categories c ON c.label_kind = 'crime_type' AND c.label_key = lower(rtrim(t.crime_type, ' '))
JOIN label_categories a ON a.label_kind = 'first_outcome' AND a.label_key = lower(rtrim(t.first_outcome, ' '))
JOIN label_categories z ON z.label_kind = 'final_outcome' AND z.label_key = lower(rtrim(t.final_outcome, ' '))
