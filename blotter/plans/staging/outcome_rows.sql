-- The outcome feeds of both forces, with month keys.
SELECT *,
       force_name || '_outcome' AS table_name,
       CASE WHEN regexp_full_match(left(outcome_month, 4), '[0-9]{4}')
             AND regexp_full_match(right(outcome_month, 2), '0[1-9]|1[0-2]')
            THEN CAST(left(outcome_month, 4) || right(outcome_month, 2) AS INTEGER) END AS outcome_date
FROM (SELECT 'city' AS force_name, * FROM city_outcome
      UNION ALL
      SELECT 'metro', * FROM metro_outcome)
