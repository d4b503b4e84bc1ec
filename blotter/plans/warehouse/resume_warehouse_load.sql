-- uses: stored_facts, dim_crime
SELECT force_name, crime_date, count(*) AS fact_rows, count(DISTINCT crime_id) AS distinct_ids,
       count(*) FILTER (source_id IS NULL) AS generated_ids,
       count(*) FILTER (crime_id IN (SELECT crime_id FROM dim_crime)) AS matched_rows
FROM stored_facts
GROUP BY force_name, crime_date
