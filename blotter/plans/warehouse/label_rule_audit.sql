-- uses: ruled_labels, label_uses
WITH rules AS (
    SELECT *, lower(rtrim(label_text, ' ')) AS label_key,
           list_position(CASE WHEN label_kind = 'crime_type' THEN ['Theft', 'Violent', 'Antisocial', 'Other']
                              WHEN label_kind IN ('first_outcome', 'final_outcome')
                              THEN ['No Consequence', 'Penalty Issued', 'Warning'] END, category) AS category_id
    FROM label_rules
), uses AS (
    SELECT label_kind, label_key, count(*) AS incidents FROM label_uses GROUP BY ALL
)
SELECT label_kind, label_text, category,
       CASE WHEN category_id IS NULL THEN 'invalid'
            WHEN category_id <> if(label_kind <> 'crime_type' AND label_key = 'none', 1, ruled_id) THEN 'overridden'
            WHEN uses.incidents IS NULL THEN 'unused'
            ELSE 'applied' END AS status,
       coalesce(uses.incidents, 0) AS incidents
FROM rules
LEFT JOIN ruled_labels USING (label_kind, label_key)
LEFT JOIN uses USING (label_kind, label_key)
