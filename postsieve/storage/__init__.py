"""Storage for job output: write-once folders, Parquet tables and ordered text files."""
