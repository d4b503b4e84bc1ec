-- uses: street_rows, outcome_rows
WITH text_columns(table_name, column_names) AS (
    SELECT unnest(['city_street', 'metro_street']),
           ['crime_id', 'crime_month', 'lsoa_code', 'crime_type', 'last_outcome', 'context_note']
    UNION ALL SELECT unnest(['city_outcome', 'metro_outcome']), ['crime_id', 'outcome_month', 'outcome_type']
    UNION ALL SELECT 'area_lookup', ['lsoa_code', 'area_name']
    UNION ALL SELECT 'boroughs', ['borough_name']
), records(table_name, texts) AS (
    SELECT table_name, [crime_id, crime_month, lsoa_code, crime_type, last_outcome, context_note] FROM street_rows
    UNION ALL SELECT table_name, [crime_id, outcome_month, outcome_type] FROM outcome_rows
    UNION ALL SELECT 'area_lookup', [lsoa_code, area_name] FROM area_lookup
    UNION ALL SELECT 'boroughs', [borough_name] FROM boroughs
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
       (count(present) - count(cell)) / nullif(count(present), 0) AS null_share,
       CAST(max(length(rtrim(cell, ' '))) AS INTEGER) AS max_length
FROM (SELECT table_name, generate_subscripts(column_names, 1) AS place, unnest(column_names) AS column_name
      FROM text_columns)
LEFT JOIN (SELECT table_name, generate_subscripts(texts, 1) AS place, unnest(texts) AS cell, true AS present
           FROM records)
    USING (table_name, place)
GROUP BY table_name, column_name
