-- uses: street_rows, outcome_rows
SELECT table_name AS scope, crime_id, count(*) AS row_count,
       count(DISTINCT [crime_month, lsoa_code, crime_type, last_outcome]) AS versions
FROM street_rows
GROUP BY table_name, crime_id
HAVING count(*) > 1 OR crime_id IS NULL
UNION ALL
SELECT table_name, crime_id, count(*), count(DISTINCT [outcome_month, outcome_type])
FROM outcome_rows
GROUP BY table_name, crime_id
HAVING count(*) > 1 OR crime_id IS NULL
UNION ALL
SELECT 'both_forces', crime_id, count(*), count(DISTINCT [crime_month, lsoa_code, crime_type, last_outcome])
FROM street_rows
WHERE crime_id IS NOT NULL
GROUP BY crime_id
HAVING count(DISTINCT force_name) = 2
