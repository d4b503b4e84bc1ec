-- However the rows are divided into deliveries, the merged table ends up as the timeline of them all.
-- uses: incident_timeline
SELECT * FROM incident_timeline
