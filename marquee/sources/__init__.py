"""Reading and writing tables: Parquet folders, delivered text lines, TSV and reports."""
