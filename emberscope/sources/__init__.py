"""Readers that load logs, archives, reports and scripts into DataFrames."""
