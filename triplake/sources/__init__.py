"""Readers: trip tables, landed text lines, lake months and CSV files addressed by URL."""
