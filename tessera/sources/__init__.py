"""Sources and sinks: declared schemas, table and seed readers, CSV/table/view writers, loads."""
