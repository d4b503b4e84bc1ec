-- uses: street_rows, outcome_rows
SELECT *
FROM (SELECT table_name, crime_id, crime_month AS month_text, lsoa_code, crime_type, delivered_on,
             concat_ws(',', CASE WHEN crime_id IS NULL AND NOT antisocial THEN 'crime_id' END,
                            CASE WHEN crime_month IS NULL THEN 'crime_month' END,
                            CASE WHEN lsoa_code IS NULL THEN 'lsoa_code' END,
                            CASE WHEN crime_type IS NULL THEN 'crime_type' END) AS missing_columns
      FROM street_rows
      UNION ALL
      SELECT table_name, crime_id, outcome_month, NULL, NULL, delivered_on,
             concat_ws(',', CASE WHEN crime_id IS NULL THEN 'crime_id' END,
                            CASE WHEN outcome_month IS NULL THEN 'outcome_month' END)
      FROM outcome_rows)
WHERE missing_columns <> ''
