"""Sources and sinks: Parquet tables, JSON-lines files, broker messages and warehouse tables."""
