-- uses: categorised_facts
SELECT *, category_total / month_total AS category_share
FROM (SELECT source_id, borough_id, crime_date, lsoa_code, category,
             count(*) OVER (PARTITION BY borough_id, crime_date) AS month_total,
             count(*) OVER (PARTITION BY borough_id, crime_date, category) AS category_total,
             count(*) OVER (PARTITION BY borough_id, crime_date, lsoa_code) AS area_total
      FROM categorised_facts)
