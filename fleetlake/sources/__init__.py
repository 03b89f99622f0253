"""Sources and sinks: stored tables, landed event lines and JSON-lines export."""
