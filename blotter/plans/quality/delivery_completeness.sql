-- uses: street_rows, outcome_rows
WITH lags AS (
    SELECT table_name,
           CAST(date_diff('month', make_date(date_key // 100, date_key % 100, 1),
                          delivered_on) AS INTEGER) AS lag_months
    FROM (SELECT table_name, delivered_on, crime_date AS date_key FROM street_rows
          UNION ALL
          SELECT table_name, delivered_on, outcome_date FROM outcome_rows)
    WHERE date_key IS NOT NULL
)
SELECT DISTINCT table_name, lag_months, count(*) OVER (PARTITION BY table_name, lag_months) AS row_count,
       cume_dist() OVER (PARTITION BY table_name ORDER BY lag_months) AS share_arrived
FROM lags
