-- uses: street_rows, outcome_rows
SELECT table_name, key_value, count(*) AS estimated_rows
FROM (SELECT table_name, lsoa_code AS key_value FROM street_rows UNION ALL SELECT table_name, crime_id
      FROM outcome_rows)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY table_name)
