-- The mart's counts are worked out twice, in an old edition that lacks the later deliveries and in a new one.
-- uses: street_rows, outcome_rows, ruled_labels, dim_geography, dim_borough, covered_months
WITH reports AS (
    SELECT *
    FROM (SELECT *, unnest(if(delivered_on < DATE '2016-07-01', ['old', 'new'], ['new'])) AS edition FROM street_rows)
    WHERE crime_id IS NOT NULL OR antisocial
    QUALIFY crime_id IS NULL OR row_number() OVER (
        PARTITION BY edition, crime_id
        ORDER BY force_name, crime_date NULLS LAST, lsoa_code NULLS LAST,
                 lower(rtrim(crime_type, ' ')) NULLS LAST, lower(rtrim(last_outcome, ' ')) NULLS LAST) = 1
), finals AS (
    SELECT edition, force_name, crime_id, outcome_type
    FROM (SELECT *, unnest(if(delivered_on < DATE '2016-07-01', ['old', 'new'], ['new'])) AS edition FROM outcome_rows)
    QUALIFY row_number() OVER (
        PARTITION BY edition, force_name, crime_id
        ORDER BY outcome_date DESC NULLS LAST, lower(rtrim(outcome_type, ' ')) NULLS LAST) = 1
), labelled AS (
    SELECT edition, borough_name, crime_date,
           coalesce(lower(rtrim(last_outcome, ' ')), 'none') AS first_key,
           coalesce(lower(rtrim(outcome_type, ' ')), 'none') AS final_key
    FROM reports
    LEFT JOIN finals USING (edition, force_name, crime_id)
    JOIN dim_geography USING (lsoa_code)
    JOIN dim_borough USING (borough_id)
    JOIN covered_months USING (borough_id, crime_date)
    WHERE crime_type IS NOT NULL
), decided AS (
    SELECT edition, borough_name, crime_date,
           coalesce(nullif(if(first_key = 'none', 1, coalesce(a.ruled_id, 2)), 1),
                    if(final_key = 'none', 1, coalesce(z.ruled_id, 2))) AS category_id
    FROM labelled
    LEFT JOIN ruled_labels a ON a.label_kind = 'first_outcome' AND a.label_key = first_key
    LEFT JOIN ruled_labels z ON z.label_kind = 'final_outcome' AND z.label_key = final_key
), counts AS (
    SELECT edition, borough_name, crime_date,
           [count(*), count(*) FILTER (category_id = 3), count(*) FILTER (category_id = 2)] AS figures
    FROM decided
    GROUP BY edition, borough_name, crime_date
)
SELECT borough_name, crime_date // 100 AS year, crime_date % 100 AS month,
       CASE WHEN o.figures IS NULL THEN 'insert' WHEN n.figures IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.figures[1] AS old_facts, o.figures[2] AS old_warnings, o.figures[3] AS old_penalties,
       n.figures[1] AS new_facts, n.figures[2] AS new_warnings, n.figures[3] AS new_penalties
FROM (SELECT * FROM counts WHERE edition = 'old') o
FULL JOIN (SELECT * FROM counts WHERE edition = 'new') n USING (borough_name, crime_date)
WHERE o.figures IS DISTINCT FROM n.figures
