"""Data sources and sinks: folders, catalogs and SQL databases."""
