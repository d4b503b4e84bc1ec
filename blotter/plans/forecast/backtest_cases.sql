-- Each borough, category and pair of consecutive months that has a weather shift.
-- uses: category_panel
SELECT *
FROM (SELECT t.crime_date AS target_date,
             ((t.temp - b.temp) / nullif(b.temp, 0) + (t.rainfall - b.rainfall) / nullif(b.rainfall, 0)
              + (t.sun_hours - b.sun_hours) / nullif(b.sun_hours, 0)) / 3 AS shift,
             unnest(['Theft', 'Violent', 'Antisocial', 'Other']) AS category,
             unnest([b.theft, b.violent, b.antisocial, b.other]) AS base_count,
             unnest([t.theft, t.violent, t.antisocial, t.other]) AS actual
      FROM category_panel b
      JOIN category_panel t ON t.borough_name = b.borough_name AND t.year * 12 + t.month = b.year * 12 + b.month + 1)
WHERE shift IS NOT NULL
