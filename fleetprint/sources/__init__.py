"""Readers and writers for input tables, daily CSV files, saved models and job output."""
