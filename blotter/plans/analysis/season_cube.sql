-- uses: decided_facts
SELECT borough_name, year, season, category, count(*) AS facts, count(DISTINCT lsoa_code) AS areas,
       count(*) FILTER (deciding_category = 'Warning') / count(*) AS warning_ratio,
       count(*) FILTER (deciding_category = 'Penalty Issued') / count(*) AS penalty_ratio
FROM decided_facts
GROUP BY CUBE (borough_name, year, season, category)
HAVING count(*) > 0
