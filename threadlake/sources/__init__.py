"""Sources and sinks: Parquet tables, raw dump lines, compressed dumps, JSONL and TSV."""
