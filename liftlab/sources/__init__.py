"""I/O utilities for reading feed tables, parsing export lines, running SQL queries and writing Parquet tables."""
