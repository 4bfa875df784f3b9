"""Table schemas, readers bound by column name, and writers (sinks)."""
