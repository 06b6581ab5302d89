"""Sources and sinks: feed scanners, Parquet table storage and JDBC exchange."""
