-- Enriched fresh minute summaries replace enriched stored rows of the same key.
WITH changes AS ({{stream_enriched_summary}}), cur AS ({{enrich_summary_job}})
SELECT * FROM changes
UNION ALL
SELECT c.* FROM cur c ANTI JOIN changes USING (serial_number, time_bucket)
