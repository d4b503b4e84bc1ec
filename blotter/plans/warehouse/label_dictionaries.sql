-- uses: label_uses
SELECT label_kind, CAST(row_number() OVER (PARTITION BY label_kind ORDER BY label_key) AS INTEGER) AS label_id,
       min(label) AS label
FROM label_uses
WHERE label_kind = 'crime_type' OR label_key <> 'none'
GROUP BY label_kind, label_key
UNION ALL
SELECT unnest(['first_outcome', 'final_outcome']), 0, 'None'
