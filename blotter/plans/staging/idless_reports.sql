-- Every anti-social row without an id, with the beginning that the generated ids of all its copies share.
-- uses: street_rows
SELECT *,
       'asb-' || left(sha256(concat_ws('|',
                                       concat_ws(':', length(force_name), force_name),
                                       concat_ws(':', length(CAST(crime_date AS VARCHAR)), crime_date),
                                       concat_ws(':', length(lsoa_code), lsoa_code),
                                       concat_ws(':', length(crime_type), crime_type),
                                       concat_ws(':', length(last_outcome), last_outcome))), 40) AS report_id
FROM street_rows
WHERE crime_id IS NULL AND antisocial
