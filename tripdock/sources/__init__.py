"""Readers for CSV files, line tables, HTTP response bodies, URLs and folders."""
