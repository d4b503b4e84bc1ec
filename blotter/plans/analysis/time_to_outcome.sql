-- uses: decided_facts
SELECT * EXCLUDE (gaps), gaps[(timed + 1) // 2] AS median_months, gaps[(9 * timed + 9) // 10] AS p90_months
FROM (SELECT borough_name, category, count(*) AS facts,
             count(*) FILTER (months_between IS NULL) AS undated,
             count(*) FILTER (months_between < 0) AS backdated,
             count(*) FILTER (months_between >= 0) AS timed,
             avg(months_between) FILTER (months_between >= 0) AS mean_months,
             list(months_between ORDER BY months_between) FILTER (months_between >= 0) AS gaps
      FROM decided_facts
      GROUP BY borough_name, category)
