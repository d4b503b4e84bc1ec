-- uses: decided_facts, dim_borough, dim_population
WITH budgets AS (
    SELECT borough_id, budget_year AS year, min(amount) AS budget
    FROM borough_budget
    JOIN (SELECT lower(rtrim(borough_name, ' ')) AS name_key, min(borough_id) AS borough_id FROM dim_borough GROUP BY 1)
        ON name_key = lower(trim(bor_name, ' '))
    WHERE budget_year IS NOT NULL AND amount > 0
    GROUP BY borough_id, budget_year
    HAVING count(DISTINCT amount) = 1
), counts AS (
    SELECT borough_id, borough_name, year, count(*) AS facts,
           count(*) FILTER (deciding_category = 'Warning') AS warnings,
           count(*) FILTER (deciding_category = 'Penalty Issued') AS penalties
    FROM decided_facts
    GROUP BY borough_id, borough_name, year
), measured AS (
    SELECT borough_name, year, facts, warnings, penalties, budget, budget / population AS budget_per_resident,
           budget / nullif(warnings + penalties, 0) AS cost_per_success,
           (warnings + penalties) * 1000000 / budget AS successes_per_million
    FROM counts
    LEFT JOIN budgets USING (borough_id, year)
    LEFT JOIN dim_population USING (borough_id, year)
)
SELECT *, CAST(if(budget IS NULL, NULL, 1 + (
    SELECT count(*) FROM measured o WHERE o.year = m.year AND o.successes_per_million > m.successes_per_million
)) AS INTEGER) AS year_rank
FROM measured m
