-- uses: categorised_timeline
SELECT force_name, category AS crime_category, first_category, final_category, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY force_name, category, first_category) AS share
FROM categorised_timeline
GROUP BY force_name, category, first_category, final_category
