-- uses: street_rows
SELECT disputed, count(*) AS ids, CAST(sum(reports) AS BIGINT) AS row_count, max(reports) AS most_rows
FROM (SELECT count(*) AS reports,
             concat_ws(',', CASE WHEN count(DISTINCT force_name) > 1 THEN 'force_name' END,
                            CASE WHEN count(DISTINCT [crime_date]) > 1 THEN 'crime_date' END,
                            CASE WHEN count(DISTINCT [lsoa_code]) > 1 THEN 'lsoa_code' END,
                            CASE WHEN count(DISTINCT [lower(rtrim(crime_type, ' '))]) > 1 THEN 'crime_type' END,
                            CASE WHEN count(DISTINCT [lower(rtrim(last_outcome, ' '))]) > 1 THEN 'last_outcome' END
             ) AS disputed
      FROM street_rows
      WHERE crime_id IS NOT NULL
      GROUP BY crime_id)
WHERE reports > 1
GROUP BY disputed
