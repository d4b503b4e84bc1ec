-- uses: label_dictionaries, label_uses, ruled_labels
WITH entries AS (
    SELECT label_kind, label_key, coalesce(incidents, 0) AS incidents,
           CAST(CASE WHEN label_kind = 'crime_type' THEN coalesce(ruled_id, 1)
                     WHEN label_key = 'none' THEN 1
                     ELSE coalesce(ruled_id, 2) END AS INTEGER) AS category_id
    FROM (SELECT label_kind, lower(rtrim(label, ' ')) AS label_key FROM label_dictionaries)
    LEFT JOIN ruled_labels USING (label_kind, label_key)
    LEFT JOIN (SELECT label_kind, label_key, count(*) AS incidents FROM label_uses GROUP BY ALL)
        USING (label_kind, label_key)
)
SELECT label_kind, label_key, category_id,
       CASE WHEN label_kind = 'crime_type' THEN ['Theft', 'Violent', 'Antisocial', 'Other'][category_id]
            ELSE ['No Consequence', 'Penalty Issued', 'Warning'][category_id] END AS category,
       incidents
FROM entries
