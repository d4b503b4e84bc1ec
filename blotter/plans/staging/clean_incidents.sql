-- uses: surviving_reports
SELECT * FROM surviving_reports WHERE lsoa_code IS NOT NULL
