"""Sources and sinks: event schemas, raw tables, landed JSON files and the table store."""
