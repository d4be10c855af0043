"""DataFrame-to-DataFrame operators: parsing, keyed tables, windows, joins, reports."""
