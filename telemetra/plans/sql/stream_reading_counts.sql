-- Same result as the per-minute reading counts over all messages.
SELECT * FROM ({{reading_counts_moving_average}})
