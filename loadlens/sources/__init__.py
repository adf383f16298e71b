"""Sources and sinks: SQL dumps, load-once stores, typed result tables, JDBC."""
