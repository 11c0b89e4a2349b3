"""Readers and writers for the plant's source tables, incoming CSV files and job-managed tables."""
