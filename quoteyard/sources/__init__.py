"""Sources and sinks: data directories, stored tables, topics, HTTP, JDBC and exports."""
