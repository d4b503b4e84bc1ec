-- uses: outcome_rows
WITH monthly AS (
    SELECT force_name, crime_id, outcome_date, min(lower(rtrim(outcome_type, ' '))) AS outcome
    FROM outcome_rows
    WHERE crime_id IS NOT NULL AND outcome_type IS NOT NULL AND outcome_date IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT * FROM monthly
    QUALIFY outcome IS DISTINCT FROM lag(outcome) OVER (PARTITION BY force_name, crime_id ORDER BY outcome_date)
)
SELECT force_name, crime_id, CAST(row_number() OVER spells AS INTEGER) AS spell_no, outcome,
       outcome_date AS valid_from, lead(outcome_date) OVER spells AS valid_to
FROM starts
WINDOW spells AS (PARTITION BY force_name, crime_id ORDER BY outcome_date)
