-- uses: categorised_facts, calendar_months
WITH monthly AS (
    SELECT borough_name, category, crime_date, count(*) AS n FROM categorised_facts GROUP BY ALL
), series AS (
    SELECT DISTINCT borough_name, unnest(['Theft', 'Violent', 'Antisocial', 'Other']) AS category FROM monthly
), months AS (
    SELECT list(date_key) AS date_keys FROM calendar_months
    WHERE date_key BETWEEN 201212 AND (SELECT max(crime_date) FROM monthly)
), totals AS (
    SELECT borough_name, category, date_key,
           CAST(coalesce(sum(n) FILTER (crime_date = date_key), 0) AS BIGINT) AS facts,
           CAST(coalesce(sum(n) FILTER (date_key - crime_date BETWEEN 0 AND 99), 0) AS BIGINT) AS trailing_facts,
           CASE WHEN date_key >= 201312
                THEN CAST(coalesce(sum(n) FILTER (date_key - crime_date BETWEEN 100 AND 199), 0) AS BIGINT)
           END AS previous_trailing
    FROM (SELECT *, unnest((SELECT date_keys FROM months)) AS date_key FROM series)
    LEFT JOIN monthly USING (borough_name, category)
    GROUP BY borough_name, category, date_key
)
SELECT *, (trailing_facts - previous_trailing) / nullif(previous_trailing, 0) AS relative_change FROM totals
