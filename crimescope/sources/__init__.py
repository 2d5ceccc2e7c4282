"""Sources and sinks: Parquet, CSV, JSON, keyed JSON documents, JDBC and published results."""
