-- The timeline is worked out afresh for each id and each day on which a feed mentions it.
-- uses: street_rows, outcome_rows
WITH days AS (
    SELECT crime_id, delivered_on AS known_from FROM street_rows UNION SELECT crime_id, delivered_on FROM outcome_rows
), reports AS (
    SELECT crime_id, known_from, force_name, crime_date, lsoa_code, crime_type, last_outcome
    FROM days JOIN street_rows USING (crime_id)
    WHERE delivered_on <= known_from
    QUALIFY row_number() OVER (
        PARTITION BY crime_id, known_from
        ORDER BY force_name, crime_date NULLS LAST, lsoa_code NULLS LAST,
                 lower(rtrim(crime_type, ' ')) NULLS LAST, lower(rtrim(last_outcome, ' ')) NULLS LAST,
                 crime_type, last_outcome) = 1
), states AS (
    SELECT r.* EXCLUDE (last_outcome), o.outcome_date,
           coalesce(last_outcome, 'None') AS first_outcome, coalesce(outcome_type, 'None') AS final_outcome
    FROM reports r
    LEFT JOIN outcome_rows o ON o.crime_id = r.crime_id AND o.force_name = r.force_name AND delivered_on <= known_from
    QUALIFY row_number() OVER (
        PARTITION BY r.crime_id, known_from
        ORDER BY o.outcome_date DESC NULLS LAST, lower(rtrim(outcome_type, ' ')) NULLS LAST, outcome_type) = 1
), changes AS (
    SELECT *
    FROM (SELECT *, (force_name, crime_date, outcome_date, lsoa_code, crime_type, first_outcome, final_outcome) AS state
          FROM states)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY crime_id ORDER BY known_from)
), idless AS (
    SELECT *,
           concat_ws('|',
                     concat_ws(':', length(force_name), force_name),
                     concat_ws(':', length(CAST(crime_date AS VARCHAR)), crime_date),
                     concat_ws(':', length(lsoa_code), lsoa_code),
                     concat_ws(':', length(crime_type), crime_type),
                     concat_ws(':', length(last_outcome), last_outcome)) AS content
    FROM street_rows
    WHERE crime_id IS NULL AND antisocial AND lsoa_code IS NOT NULL
)
SELECT crime_id, crime_id AS source_id, force_name, crime_date, outcome_date,
       (outcome_date // 100 - crime_date // 100) * 12 + outcome_date % 100 - crime_date % 100 AS months_between,
       lsoa_code, crime_type, first_outcome, final_outcome,
       CAST(row_number() OVER (PARTITION BY crime_id ORDER BY known_from) AS INTEGER) AS version_no,
       known_from, known_to
FROM (SELECT *, lead(known_from) OVER (PARTITION BY crime_id ORDER BY known_from) AS known_to FROM changes)
WHERE lsoa_code IS NOT NULL
UNION ALL
SELECT 'asb-' || left(sha256(content), 40) || '-' || row_number() OVER (PARTITION BY content ORDER BY delivered_on),
       NULL, force_name, crime_date, NULL, NULL, lsoa_code, crime_type, coalesce(last_outcome, 'None'), 'None',
       1, delivered_on, NULL
FROM idless
