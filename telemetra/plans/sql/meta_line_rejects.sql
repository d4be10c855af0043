-- Metadata lines that are neither header nor blank and are rejected.
SELECT line_no, line FROM ({{meta_lines_parsed}}) WHERE NOT skip AND NOT accepted
