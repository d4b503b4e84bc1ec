SELECT borough_id, substr(b.borough_name, 1, 22) AS borough_name, grid_id,
       CAST(length(rtrim(b.borough_name, ' ')) AS INTEGER) AS name_length
FROM boroughs b
