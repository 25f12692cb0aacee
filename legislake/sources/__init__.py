"""Input tables: fetched files (Parquet or a folder tree), current versions, document picks and schemas."""
