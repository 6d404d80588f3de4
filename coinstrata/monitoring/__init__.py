"""Operational monitoring reports for pipeline runs, the schedule, raw files and feeds."""
