"""Data sources and sinks: schemas, archived datasets, message feeds and tables."""
