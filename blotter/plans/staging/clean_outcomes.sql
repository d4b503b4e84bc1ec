-- uses: outcome_rows
SELECT force_name, crime_id, outcome_date, outcome_type,
       count(*) OVER (PARTITION BY force_name, crime_id) AS report_count
FROM outcome_rows
WHERE crime_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY force_name, crime_id
    ORDER BY outcome_date DESC NULLS LAST, lower(rtrim(outcome_type, ' ')) NULLS LAST, outcome_type) = 1
