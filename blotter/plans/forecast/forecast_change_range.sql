-- uses: forecast_change_long
SELECT max(change_count) AS max_change, min(change_count) AS min_change, count(*) AS value_count
FROM forecast_change_long
