-- uses: police_efficiency, weather_trend, rate_forecast, count_change_forecast
WITH exports(export_name, row_count, filled, headers) AS (
    SELECT 'police_efficiency', count(*),
           [count(borough_name), count(year), count(month), count(warning_ratio), count(penalty_ratio),
            count(crime_rate),
            count(temp), count(rainfall), count(sun_hours)],
           ['Borough', 'Year', 'Month', 'Warning Ratio', 'Penalty Ratio', 'Crime Count per 1000pop',
            'Temp (C)', 'Rainfall (mm)', 'Sunlight Hours']
    FROM police_efficiency
    UNION ALL
    SELECT 'weather_trend', count(*),
           [count(borough_name), count(year), count(month), count(theft_rate), count(violent_rate),
            count(antisocial_rate), count(other_rate), count(temp), count(rainfall), count(sun_hours)],
           ['borough_name', 'year', 'month', 'Theft Count per 1000pop', 'Violent Count per 1000pop',
            'Anti-social Count per 1000pop', 'Other Count per 1000pop', 'temp', 'rainfall', 'sun_hours']
    FROM weather_trend
    UNION ALL
    SELECT 'rate_forecast', count(*),
           [count(borough_name), count(year), count(month), count(last_theft), count(last_violent),
            count(last_antisocial),
            count(last_other), count(new_theft), count(new_violent), count(new_antisocial), count(new_other)],
           ['borough_name', 'year', 'month', 'last_theft', 'last_violent', 'last_antisocial',
            'last_other', 'new_theft', 'new_violent', 'new_antisocial', 'new_other']
    FROM rate_forecast
    UNION ALL
    SELECT 'count_change_forecast', count(*),
           [count(borough_name), count(theft_change), count(violent_change), count(antisocial_change),
            count(other_change)],
           ['borough_name', 'theft_change', 'violent_change', 'antisocial_change', 'other_change']
    FROM count_change_forecast
)
SELECT export_name, CAST(generate_subscripts(headers, 1) AS INTEGER) AS column_no, unnest(headers) AS header,
       row_count, row_count - unnest(filled) AS null_count
FROM exports
