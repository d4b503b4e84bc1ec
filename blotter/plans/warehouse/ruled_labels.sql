-- The category id that the rules give each folded label they mention.
SELECT label_kind, lower(rtrim(label_text, ' ')) AS label_key,
       min(list_position(CASE WHEN label_kind = 'crime_type' THEN ['Theft', 'Violent', 'Antisocial', 'Other']
                              ELSE ['No Consequence', 'Penalty Issued', 'Warning'] END, category)) AS ruled_id
FROM label_rules
GROUP BY 1, 2
