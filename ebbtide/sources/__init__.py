"""I/O for landing directories, Parquet tables and shared scratch storage."""
