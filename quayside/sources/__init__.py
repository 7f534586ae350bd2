"""Sources and sinks: trade tables, landed files, and table/file writers."""
