"""Sources and sinks: landing tables, versioned Parquet stores, JDBC and JSON lines."""
