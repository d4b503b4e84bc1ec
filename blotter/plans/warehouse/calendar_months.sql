-- The 84 months of the default calendar.
SELECT CAST(year * 100 + month AS INTEGER) AS date_key, year, month,
       ['win', 'spr', 'sum', 'aut'][month % 12 // 3 + 1] AS season
FROM (SELECT CAST(2012 + step // 12 AS INTEGER) AS year, CAST(step % 12 + 1 AS INTEGER) AS month
      FROM range(84) steps(step))
