"""Data I/O: schemas, CSV files, scratch tables and published results."""
