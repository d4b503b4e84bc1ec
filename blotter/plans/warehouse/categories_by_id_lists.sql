-- uses: label_dictionaries, label_categories
-- The dictionary ids that older dashboards list under each category.
WITH id_lists(label_kind, category, label_ids) AS (
    VALUES ('crime_type', 'Antisocial', [1, 2, 11]),
           ('crime_type', 'Violent', [3, 4, 6, 13, 14]),
           ('crime_type', 'Other', [16]),
           ('first_outcome', 'No Consequence', [0, 1, 4, 8, 11, 15, 16, 18, 20, 22, 23, 24, 25, 26]),
           ('first_outcome', 'Warning', [12, 17, 19]),
           ('final_outcome', 'No Consequence', [0, 1, 9, 13, 15, 17, 20, 21, 22, 23]),
           ('final_outcome', 'Warning', [10, 14, 16])
), listed AS (
    SELECT d.*, coalesce(l.category,
                         CASE WHEN d.label_kind = 'crime_type' THEN 'Theft' ELSE 'Penalty Issued' END) AS category
    FROM label_dictionaries d
    LEFT JOIN id_lists l ON l.label_kind = d.label_kind AND list_contains(l.label_ids, d.label_id)
)
SELECT listed.*, listed.category = ruled.category AS agrees
FROM listed
JOIN label_categories ruled
    ON ruled.label_kind = listed.label_kind AND ruled.label_key = lower(rtrim(listed.label, ' '))
