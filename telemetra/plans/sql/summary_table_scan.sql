-- Current rows of the stored per-minute summary table.
SELECT * FROM ({{summary_current}})
