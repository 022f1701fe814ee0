"""Readers and writers: CSV exports, SQLite log files and the day-partitioned log table."""
