-- The facts with the category of their crime type.
-- uses: placed_facts, ruled_labels
SELECT f.*, ['Theft', 'Violent', 'Antisocial', 'Other'][coalesce(r.ruled_id, 1)] AS category
FROM placed_facts f
LEFT JOIN ruled_labels r ON r.label_kind = 'crime_type' AND r.label_key = f.type_key
