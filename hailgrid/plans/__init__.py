"""End-to-end analyses.

Functions that take ``(spark, data_dir)`` read the Parquet tables described in ``hailgrid.sources.tables``;
functions named ``run_*`` read input files and write output files. Each ``*_sql`` module contains brute-force
DuckDB reference queries that the tests use to verify the corresponding module's results.
"""
