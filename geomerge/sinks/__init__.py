"""Output sinks: versioned directories of Parquet tables and external targets."""
