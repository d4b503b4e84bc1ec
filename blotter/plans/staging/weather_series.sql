WITH raw AS (
    SELECT 'temp' AS measure, * FROM weather_temp
    UNION ALL SELECT 'rainfall', * FROM weather_rain
    UNION ALL SELECT 'sun_hours', * FROM weather_sun
), parsed AS (
    SELECT measure, grid_id,
           TRY_CAST(substr(period_text, 1, 4) || substr(period_text, 6, 2) AS INTEGER) AS date_key,
           CASE WHEN regexp_full_match(trim(reading, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(reading, ' ') AS DOUBLE))
                THEN TRY_CAST(trim(reading, ' ') AS DOUBLE) + 0.0 END AS number
    FROM raw
    WHERE grid_id IS NOT NULL
      AND regexp_full_match(substr(period_text, 1, 4), '[0-9]{4}')
      AND regexp_full_match(substr(period_text, 6, 2), '0[1-9]|1[0-2]')
)
SELECT measure, date_key, grid_id, TRY_CAST(concat(date_key, grid_id) AS BIGINT) AS weather_id,
       CASE WHEN count(DISTINCT number) = 1 THEN min(number) END AS value,
       count(*) AS row_count, count(DISTINCT number) AS value_count
FROM parsed
GROUP BY measure, date_key, grid_id
