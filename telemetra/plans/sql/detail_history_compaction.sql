-- Compaction changes nothing that a reader of the history sees.
SELECT * FROM ({{stream_detail}})
