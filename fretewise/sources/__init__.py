"""Sources and sinks: declared-schema feed readers, CSV and JSON interchange."""
