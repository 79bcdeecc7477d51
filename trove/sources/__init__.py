"""Readers and writers for the raw corpus formats (CSV, JSON lines, zipped
line files, class folders, IDX digit files, word lists)."""
