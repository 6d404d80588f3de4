"""Data quality checks, implemented as read-only queries that report their findings."""
