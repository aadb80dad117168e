"""Sources and sinks: schemas, CSV files, Parquet tables and JDBC."""
