"""Data sources and sinks: input tables, the sales topic, stores and databases."""
