-- uses: clean_incidents, clean_outcomes
SELECT i.crime_id, i.source_id, i.force_name, i.crime_date, o.outcome_date,
       (o.outcome_date // 100 - i.crime_date // 100) * 12 + o.outcome_date % 100 - i.crime_date % 100 AS months_between,
       i.lsoa_code, i.crime_type,
       coalesce(i.last_outcome, 'None') AS first_outcome,
       coalesce(o.outcome_type, 'None') AS final_outcome
FROM clean_incidents i
LEFT JOIN clean_outcomes o ON o.force_name = i.force_name AND o.crime_id = i.source_id
