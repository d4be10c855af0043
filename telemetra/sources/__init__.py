"""Sources and sinks: message topics, stored tables, metadata files."""
