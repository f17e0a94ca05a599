"""Data quality checks for source files and stored trips."""
