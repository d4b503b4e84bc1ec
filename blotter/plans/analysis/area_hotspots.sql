-- uses: categorised_facts
WITH areas AS (
    SELECT borough_name, year, lsoa_code, CAST(sum(n) AS BIGINT) AS facts,
           first(category ORDER BY n DESC, category) AS main_category
    FROM (SELECT borough_name, year, lsoa_code, category, count(*) AS n FROM categorised_facts GROUP BY ALL)
    GROUP BY borough_name, year, lsoa_code
)
SELECT borough_name, year,
       CAST(row_number() OVER (PARTITION BY borough_name, year ORDER BY facts DESC, lsoa_code) AS INTEGER) AS place,
       lsoa_code, facts, facts / sum(facts) OVER (PARTITION BY borough_name, year) AS share, main_category
FROM areas
QUALIFY place <= 10
