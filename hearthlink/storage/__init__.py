"""Sinks and stored tables: CSV folders, per-survey folders, keyed tables and file trees."""
