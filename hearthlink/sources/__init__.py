"""Readers: stored tables, catalog responses, URL lists, sheets, archives and data files."""
