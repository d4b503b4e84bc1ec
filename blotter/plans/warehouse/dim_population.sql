-- uses: population_cells
SELECT TRY_CAST(concat(year, borough_id) AS BIGINT) AS pop_id, year, borough_id, min(population) AS population
FROM population_cells cells
GROUP BY year, borough_id
HAVING count(DISTINCT cells.population) = 1
