-- uses: label_uses
WITH entries AS (
    SELECT label_kind, label_key, bool_and(force_name = 'metro') AS is_new,
           coalesce(min(label) FILTER (force_name = 'city'), min(label)) AS label
    FROM label_uses
    WHERE label_kind = 'crime_type' OR label_key <> 'none'
    GROUP BY label_kind, label_key
)
SELECT label_kind, CAST(row_number() OVER (PARTITION BY label_kind ORDER BY is_new, label_key) AS INTEGER) AS label_id,
       label, is_new
FROM entries
UNION ALL
SELECT unnest(['first_outcome', 'final_outcome']), 0, 'None', false
