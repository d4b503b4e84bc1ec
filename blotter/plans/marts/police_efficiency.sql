-- uses: efficiency_counts
SELECT borough_name, year, month, warnings / facts AS warning_ratio, penalties / facts AS penalty_ratio,
       facts / population * 1000 AS crime_rate, temp, rainfall, sun_hours
FROM efficiency_counts
