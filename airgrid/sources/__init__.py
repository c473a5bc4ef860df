"""Table sources and sinks: declared schemas, stored tables, archived feed pages."""
