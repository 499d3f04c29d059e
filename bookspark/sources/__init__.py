"""I/O for Parquet tables, CSV files and the cluster's shared scratch directory."""
