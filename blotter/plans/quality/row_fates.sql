-- uses: street_rows, outcome_rows, surviving_reports, clean_incidents, clean_outcomes
WITH judged AS (
    SELECT s.crime_id, s.force_name, 'street' AS feed, s.crime_date AS date_key, s.lsoa_code, s.crime_type,
           s.last_outcome AS outcome, s.delivered_on,
           CASE WHEN s.crime_id IS NULL AND NOT s.antisocial THEN 'no_id'
                WHEN s.crime_id IS NOT NULL
                 AND (s.force_name, s.crime_date, s.lsoa_code, s.crime_type, s.last_outcome) IS DISTINCT FROM
                     (r.force_name, r.crime_date, r.lsoa_code, r.crime_type, r.last_outcome) THEN 'displaced'
                WHEN s.lsoa_code IS NULL THEN 'no_location'
                ELSE 'incident' END AS fate
    FROM street_rows s
    LEFT JOIN surviving_reports r ON r.source_id = s.crime_id
    UNION ALL
    SELECT o.crime_id, o.force_name, 'outcome', o.outcome_date, NULL, NULL, o.outcome_type, o.delivered_on,
           CASE WHEN o.crime_id IS NULL THEN 'no_id'
                WHEN (o.outcome_date, o.outcome_type) IS DISTINCT FROM (f.outcome_date, f.outcome_type)
                    THEN 'superseded'
                WHEN i.crime_id IS NULL THEN 'no_incident'
                ELSE 'final_outcome' END
    FROM outcome_rows o
    LEFT JOIN clean_outcomes f ON f.force_name = o.force_name AND f.crime_id = o.crime_id
    LEFT JOIN clean_incidents i ON i.force_name = o.force_name AND i.source_id = o.crime_id
)
SELECT crime_id, force_name, feed, date_key, lsoa_code, crime_type, outcome, count(*) AS copies,
       min(delivered_on) AS first_delivered, max(delivered_on) AS last_delivered, fate
FROM judged
GROUP BY ALL
