"""Data I/O: table schemas, CSV ingestion, the Parquet warehouse and exports."""
