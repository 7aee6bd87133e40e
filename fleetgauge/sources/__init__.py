"""Data sources and sinks: topics, tables, the dimension table and the shared working directory."""
