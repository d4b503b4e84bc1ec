-- uses: street_rows, outcome_rows, surviving_reports, clean_incidents, clean_outcomes
-- uses: dim_geography, placed_facts, stored_facts
WITH reached(force_name, stage) AS (
    SELECT force_name, 'street' FROM street_rows
    UNION ALL SELECT force_name, 'identified' FROM street_rows WHERE crime_id IS NOT NULL OR antisocial
    UNION ALL SELECT force_name, 'deduplicated' FROM surviving_reports
    UNION ALL SELECT force_name, 'located' FROM clean_incidents
    UNION ALL SELECT force_name, 'typed' FROM clean_incidents WHERE crime_type IS NOT NULL
    UNION ALL SELECT force_name, 'in_area' FROM clean_incidents JOIN dim_geography USING (lsoa_code)
    WHERE crime_type IS NOT NULL
    UNION ALL SELECT force_name, 'in_calendar' FROM placed_facts
    UNION ALL SELECT force_name, 'in_mart' FROM stored_facts
    UNION ALL SELECT force_name, 'outcome' FROM outcome_rows
    UNION ALL SELECT force_name, 'outcomes' FROM clean_outcomes
), steps(origin, stage) AS (
    VALUES ('street', 'identified'), ('identified', 'deduplicated'), ('deduplicated', 'located'), ('located', 'typed'),
           ('typed', 'in_area'), ('in_area', 'in_calendar'), ('in_calendar', 'in_mart'), ('outcome', 'outcomes')
)
SELECT *, rows_in - rows_out AS rows_lost
FROM (SELECT force_name, stage,
             (SELECT count(*) FROM reached r WHERE r.force_name = s.force_name AND r.stage = s.origin) AS rows_in,
             (SELECT count(*) FROM reached r WHERE r.force_name = s.force_name AND r.stage = s.stage) AS rows_out
      FROM (SELECT unnest(['city', 'metro']) AS force_name, * FROM steps) s)
