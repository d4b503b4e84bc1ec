-- uses: clean_incidents, dim_geography
SELECT source_id, force_name, crime_date, i.lsoa_code, area_name,
       CASE WHEN a.lsoa_code IS NULL THEN 'unknown_code' ELSE 'unknown_borough' END AS reason
FROM clean_incidents i
LEFT JOIN area_lookup a ON a.lsoa_code = i.lsoa_code
ANTI JOIN dim_geography g ON g.lsoa_code = i.lsoa_code
