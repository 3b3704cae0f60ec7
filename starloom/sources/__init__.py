"""Data sources and formats: Parquet inputs, JSON, CSV, text lines, file listings and databases."""
