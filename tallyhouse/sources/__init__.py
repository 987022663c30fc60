"""Table sources and sinks: landing files, stored tables and SQL databases."""
