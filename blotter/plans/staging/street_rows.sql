-- The street feeds of both forces, with month keys.
SELECT *,
       force_name || '_street' AS table_name,
       CASE WHEN regexp_full_match(left(crime_month, 4), '[0-9]{4}')
             AND regexp_full_match(right(crime_month, 2), '0[1-9]|1[0-2]')
            THEN CAST(left(crime_month, 4) || right(crime_month, 2) AS INTEGER) END AS crime_date,
       coalesce(lower(rtrim(crime_type, ' ')) = 'anti-social behaviour', false) AS antisocial
FROM (SELECT 'city' AS force_name, * FROM city_street
      UNION ALL
      SELECT 'metro', * FROM metro_street)
