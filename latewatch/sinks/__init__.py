"""Output sinks for Parquet tables, message topics and relational databases."""
