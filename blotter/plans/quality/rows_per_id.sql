-- The street and outcome rows under each id of each force; null ids are not matched to each other.
-- uses: street_rows, outcome_rows
SELECT force_name, crime_id, coalesce(s.n, 0) AS street_rows, coalesce(o.n, 0) AS outcome_rows
FROM (SELECT force_name, crime_id, count(*) AS n FROM street_rows GROUP BY ALL) s
FULL JOIN (SELECT force_name, crime_id, count(*) AS n FROM outcome_rows GROUP BY ALL) o USING (force_name, crime_id)
