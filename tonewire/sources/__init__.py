"""Readers and writers for raw feed files, archive tables, CSV reports and incrementally loaded tables."""
