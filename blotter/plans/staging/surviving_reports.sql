-- The least row of each id, and every anti-social row without an id, located or not.
-- uses: street_rows, idless_reports
SELECT crime_id, crime_id AS source_id, force_name, crime_date, lsoa_code, crime_type, last_outcome
FROM street_rows
WHERE crime_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY crime_id
    ORDER BY force_name, crime_date NULLS LAST, lsoa_code NULLS LAST,
             lower(rtrim(crime_type, ' ')) NULLS LAST, lower(rtrim(last_outcome, ' ')) NULLS LAST,
             crime_type, last_outcome) = 1
UNION ALL
SELECT report_id || '-' || row_number() OVER (PARTITION BY report_id),
       NULL, force_name, crime_date, lsoa_code, crime_type, last_outcome
FROM idless_reports
