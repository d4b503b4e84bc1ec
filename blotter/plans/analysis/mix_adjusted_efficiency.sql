-- uses: decided_facts
SELECT borough_name, year, count(*) AS facts, CAST(sum(success) AS BIGINT) AS successes,
       fsum(norm) AS expected_successes,
       sum(success) / nullif(fsum(norm), 0) AS efficiency_index
FROM (SELECT *, avg(success) OVER (PARTITION BY year, type_key) AS norm
      FROM (SELECT *, CAST(deciding_category <> 'No Consequence' AS INTEGER) AS success FROM decided_facts))
GROUP BY borough_name, year
