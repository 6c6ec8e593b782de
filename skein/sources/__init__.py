"""Sources and sinks: Parquet tables, SQL queries, gzip example records, CSV and stores."""
