-- The positive cells of the population sheet that belong to a borough.
-- uses: dim_borough
SELECT year, borough_id, population
FROM (SELECT lower(trim(bor_name, ' ')) AS name_key,
             unnest([2012, 2013, 2014, 2015, 2016]) AS year,
             unnest([pop_2012, pop_2013, pop_2014, pop_2015, pop_2016]) AS population
      FROM borough_pop)
JOIN (SELECT lower(rtrim(borough_name, ' ')) AS name_key, min(borough_id) AS borough_id FROM dim_borough GROUP BY 1)
    USING (name_key)
WHERE population > 0
