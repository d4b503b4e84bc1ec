-- uses: rows_per_id, street_rows, outcome_rows
WITH chosen AS (
    SELECT force_name, crime_id
    FROM rows_per_id r
    WHERE r.street_rows > 0 AND r.outcome_rows > 0
    QUALIFY row_number() OVER (PARTITION BY force_name ORDER BY r.outcome_rows DESC, crime_id) = 1
)
SELECT force_name, crime_id, 'street' AS feed, crime_month AS month_text, lsoa_code, crime_type,
       last_outcome AS outcome, delivered_on
FROM street_rows JOIN chosen USING (force_name, crime_id)
UNION ALL
SELECT force_name, crime_id, 'outcome', outcome_month, NULL, NULL, outcome_type, delivered_on
FROM outcome_rows JOIN chosen USING (force_name, crime_id)
