-- The facts with their outcomes and categories.
-- uses: placed_facts, categorised_timeline
SELECT f.*, t.outcome_date, t.months_between, t.first_key, t.final_key, t.category, t.deciding_category
FROM placed_facts f
JOIN categorised_timeline t ON t.crime_id = f.crime_id
