"""Table schemas, readers and writers for source data and stored outputs."""
