"""I/O for raw source layouts, CSV files, settings tables and published outputs."""
