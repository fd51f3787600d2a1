"""Data I/O: table schemas, CSV files, scratch storage and updatable tables."""
