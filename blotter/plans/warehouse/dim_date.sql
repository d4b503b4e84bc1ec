-- uses: calendar_months, street_rows
SELECT date_key, year, month, season, count(crime_date) AS street_rows
FROM calendar_months
LEFT JOIN street_rows ON crime_date = date_key
GROUP BY ALL
