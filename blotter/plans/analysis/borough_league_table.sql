-- uses: decided_facts
WITH counted AS (
    SELECT borough_name, year, count(*) AS facts, count(*) FILTER (deciding_category <> 'No Consequence') AS successes
    FROM decided_facts
    GROUP BY ALL
), ranked AS (
    SELECT *, successes / facts AS success_ratio,
           CAST(rank() OVER (PARTITION BY year ORDER BY successes / facts DESC) AS INTEGER) AS year_rank
    FROM counted
)
SELECT r.*, earlier.year_rank - r.year_rank AS places_gained
FROM ranked r
LEFT JOIN ranked earlier ON earlier.borough_name = r.borough_name AND earlier.year = r.year - 1
