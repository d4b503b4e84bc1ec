-- uses: street_rows
SELECT force_name, antisocial, group_size, count(*) AS combinations, count(*) * group_size AS row_count
FROM (SELECT force_name, antisocial, count(*) AS group_size
      FROM street_rows
      WHERE crime_id IS NULL
      GROUP BY force_name, antisocial, crime_month, lsoa_code, crime_type, last_outcome)
GROUP BY force_name, antisocial, group_size
