-- uses: calendar_months, dim_borough, dim_geography, dim_weather, street_rows, ruled_labels, categorised_facts
WITH targets AS (
    SELECT date_key AS target_date, date_key - CASE WHEN month = 1 THEN 89 ELSE 1 END AS base_date,
           last_day(make_date(year, month, 1)) AS cutoff
    FROM calendar_months
), outlook AS (
    SELECT target_date, base_date, grid_id, avg(temp) AS temp, avg(rainfall) AS rainfall, avg(sun_hours) AS sun_hours
    FROM targets JOIN dim_weather ON date_key % 100 = target_date % 100 AND date_key < target_date
    GROUP BY ALL
), cells AS (
    SELECT borough_id, target_date, unnest(['Theft', 'Violent', 'Antisocial', 'Other']) AS category,
           ((o.temp - w.temp) / nullif(w.temp, 0) + (o.rainfall - w.rainfall) / nullif(w.rainfall, 0)
            + (o.sun_hours - w.sun_hours) / nullif(w.sun_hours, 0)) / 3 AS shift
    FROM outlook o
    JOIN dim_weather w ON w.grid_id = o.grid_id AND w.date_key = base_date
    JOIN dim_borough b ON b.grid_id = o.grid_id
), known AS (
    SELECT *
    FROM targets JOIN street_rows ON delivered_on <= cutoff
    WHERE crime_id IS NOT NULL OR antisocial
    QUALIFY crime_id IS NULL OR row_number() OVER (
        PARTITION BY crime_id, target_date
        ORDER BY force_name, crime_date NULLS LAST, lsoa_code NULLS LAST, lower(rtrim(crime_type, ' ')) NULLS LAST) = 1
), bases AS (
    SELECT borough_id, target_date, ['Theft', 'Violent', 'Antisocial', 'Other'][coalesce(ruled_id, 1)] AS category,
           count(*) AS facts
    FROM known
    JOIN dim_geography USING (lsoa_code)
    LEFT JOIN ruled_labels ON label_kind = 'crime_type' AND label_key = lower(rtrim(crime_type, ' '))
    WHERE crime_date = base_date AND crime_type IS NOT NULL
    GROUP BY ALL
), actuals AS (
    SELECT borough_id, crime_date AS target_date, category, count(*) AS facts FROM categorised_facts GROUP BY ALL
)
SELECT borough_id, target_date, category, coalesce(b.facts, 0) AS base_count, shift,
       base_count * (1 + 0.7530688 * shift) AS forecast, coalesce(a.facts, 0) AS actual,
       100 * (forecast - a.facts) / a.facts AS error
FROM cells
LEFT JOIN bases b USING (borough_id, target_date, category)
LEFT JOIN actuals a USING (borough_id, target_date, category)
WHERE shift IS NOT NULL
