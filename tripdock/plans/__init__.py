"""Batch jobs that move data from sources to sinks: loads, merges, repairs and exports."""
