"""Data sources and sinks: tables, listing pages, files and databases."""
