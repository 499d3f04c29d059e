"""Data quality: parsing, profiling, validation and cleaning of raw input data."""
