-- uses: category_rates
SELECT borough_name, year, month, replace(lower(category), 'antisocial', 'anti-social') || ' count per 1000pop' AS cat,
       rate, temp, rainfall, sun_hours
FROM category_rates
