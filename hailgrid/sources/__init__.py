"""Readers and writers: delimited text, shapefiles, Parquet tables and image files."""
