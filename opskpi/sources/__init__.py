"""Sources and sinks: Parquet task tables, partitioned JDBC reads, previews,
JSON export and validated ingestion with quarantine."""
