-- uses: placed_facts, incident_timeline, calendar_months
WITH cases AS (
    SELECT borough_name, f.crime_date AS opens,
           CASE WHEN outcome_date < f.crime_date THEN f.crime_date ELSE outcome_date END AS closes
    FROM placed_facts f
    JOIN incident_timeline USING (source_id)
)
SELECT borough_name, date_key, count(*) FILTER (opens = date_key) AS opened,
       count(*) FILTER (closes = date_key) AS closed,
       count(*) FILTER (opens <= date_key AND (closes IS NULL OR closes > date_key)) AS open_at_end
FROM (SELECT *, unnest((SELECT list(date_key) FROM calendar_months)) AS date_key FROM cases)
GROUP BY borough_name, date_key
