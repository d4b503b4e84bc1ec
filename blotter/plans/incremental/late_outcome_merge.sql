-- uses: outcome_rows, clean_outcomes
WITH earlier AS (
    SELECT * FROM outcome_rows
    WHERE delivered_on < DATE '2016-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY force_name, crime_id
        ORDER BY outcome_date DESC NULLS LAST, lower(rtrim(outcome_type, ' ')) NULLS LAST, outcome_type) = 1
)
SELECT n.force_name, n.crime_id, CASE WHEN e.crime_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       e.outcome_date AS old_outcome_date, e.outcome_type AS old_outcome_type, n.outcome_date, n.outcome_type
FROM clean_outcomes n
LEFT JOIN earlier e ON e.force_name = n.force_name AND e.crime_id = n.crime_id
WHERE e.crime_id IS NULL OR e.outcome_date IS DISTINCT FROM n.outcome_date OR e.outcome_type IS DISTINCT
FROM n.outcome_type
