"""Data sources and sinks: tables, topics, archives and versioned directories."""
