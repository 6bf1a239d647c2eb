"""Data sources and sinks: input tables, versioned datasets, JSON Lines and SQL databases."""
