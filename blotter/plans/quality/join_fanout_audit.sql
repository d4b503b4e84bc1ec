-- uses: rows_per_id
SELECT *
FROM (SELECT *, CASE WHEN crime_id IS NULL THEN 0 ELSE street_rows * greatest(outcome_rows, 1) END AS joined_count
      FROM rows_per_id)
WHERE street_rows > 0 AND joined_count <> 1
