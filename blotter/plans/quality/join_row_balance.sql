-- uses: rows_per_id
WITH sums AS (
    SELECT force_name, sum(r.street_rows) AS street_rows,
           sum(r.street_rows) FILTER (crime_id IS NULL) AS null_id_rows,
           sum(r.street_rows) FILTER (crime_id IS NOT NULL AND r.outcome_rows = 0) AS unmatched_rows,
           sum(r.street_rows) FILTER (r.outcome_rows > 0) AS matched_rows,
           sum(r.street_rows * r.outcome_rows) AS inner_join_rows,
           sum(r.street_rows * greatest(r.outcome_rows, 1)) AS left_join_rows,
           sum(r.outcome_rows) AS outcome_rows,
           sum(r.outcome_rows) FILTER (r.street_rows = 0) AS orphan_outcome_rows
    FROM (SELECT unnest(['city', 'metro']) AS force_name)
    LEFT JOIN rows_per_id r USING (force_name)
    GROUP BY force_name
)
SELECT force_name, CAST(coalesce(COLUMNS(* EXCLUDE (force_name)), 0) AS BIGINT) FROM sums
