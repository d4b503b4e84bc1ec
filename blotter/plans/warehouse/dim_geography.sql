-- uses: dim_borough
SELECT lsoa_code, min(borough_id) AS borough_id
FROM area_lookup
JOIN dim_borough ON lower(rtrim(borough_name, ' ')) = lower(rtrim(replace(area_name, right(area_name, 5), ''), ' '))
WHERE length(area_name) > 5
GROUP BY lsoa_code
