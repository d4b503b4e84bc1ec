-- uses: count_change_forecast
SELECT *
FROM (SELECT borough_name,
             unnest(['theft_change', 'violent_change', 'antisocial_change', 'other_change']) AS change_type,
             unnest([theft_change, violent_change, antisocial_change, other_change]) AS change_count
      FROM count_change_forecast)
WHERE change_count IS NOT NULL
