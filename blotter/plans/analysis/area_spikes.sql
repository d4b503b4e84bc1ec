-- uses: placed_facts
WITH monthly AS (
    SELECT lsoa_code, crime_date, borough_name, count(*) AS facts FROM placed_facts GROUP BY ALL
), compared AS (
    SELECT m.*, CAST(coalesce(sum(p.facts), 0) AS BIGINT) AS prior_facts
    FROM monthly m
    LEFT JOIN monthly p
        ON p.lsoa_code = m.lsoa_code AND p.crime_date >= m.crime_date - 100 AND p.crime_date < m.crime_date
    GROUP BY ALL
)
SELECT *, 12 * facts / nullif(prior_facts, 0) AS lift
FROM compared
WHERE crime_date >= 201301 AND facts >= 5 AND 4 * facts >= prior_facts
